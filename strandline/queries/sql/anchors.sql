-- The pairs of a read seed and a target seed with the same hash, under the repeat limit.
SELECT read_id, target_id, q.rev != t.rev AS rev, t.pos + 14 AS x,
       CASE WHEN q.rev != t.rev THEN qlen - 1 - q.pos ELSE q.pos + 14 END AS y
FROM $read_seeds q
JOIN $index_entries t USING (hash)
JOIN (SELECT read_id, length(seq) AS qlen FROM query_reads) USING (read_id)
WHERE occ_global <= 100

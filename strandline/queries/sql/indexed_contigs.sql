-- The shard and the seeds of each FASTA record in a database made from them.
SELECT file_id, record_no, name, length(seq) AS n_bases, c.shard_id AS new_shard,
       count(pos) AS n_seeds, count(*) FILTER (occ_shard > 100) AS n_repetitive
FROM $contig_bases c LEFT JOIN $seeds(contig_bases) USING (id)
GROUP BY ALL

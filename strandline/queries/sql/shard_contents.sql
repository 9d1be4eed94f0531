-- What the three first shards of the index hold.
WITH wanted AS (SELECT shard_id FROM index_shards ORDER BY shard_id LIMIT 3),
targets AS (SELECT shard_id, count(*) AS n_targets, sum(length(seq)) AS n_bases FROM ref_targets GROUP BY ALL),
seeds AS (
  SELECT shard_id, count(*) AS n_seeds, count(DISTINCT hash) AS n_hashes, max(occ_global) AS max_occ_global
  FROM $index_entries GROUP BY ALL)
SELECT shard_id, coalesce(n_targets, 0) AS n_targets, coalesce(n_bases, 0)::BIGINT AS n_bases,
       coalesce(n_seeds, 0) AS n_seeds, coalesce(n_hashes, 0) AS n_hashes,
       coalesce(max_occ_global, 0) AS max_occ_global, 15 AS k, 10 AS w
FROM wanted LEFT JOIN targets USING (shard_id) LEFT JOIN seeds USING (shard_id)

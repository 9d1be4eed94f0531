-- The seeds that each read shares with each shard, under that shard's own repeat limit.
SELECT read_id, shard_id, count(*) AS n_anchors, count(DISTINCT target_id) AS n_targets
FROM $read_seeds JOIN $index_entries USING (hash)
WHERE occ_shard <= 100
GROUP BY ALL

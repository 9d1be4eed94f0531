-- The seeds under the repeat limit in their shard.
SELECT target_id, pos, hash, rev, shard_id, occ_global <= 100 AS kept_globally
FROM $index_entries WHERE occ_shard <= 100

-- The input of chunk_steps for cutting the database into sixteen shards.
SELECT 0 AS batch, target_id AS sort_key, coalesce(length(seq), 0) AS size, 16 AS n_chunks FROM ref_targets

-- The new shard of each target.
SELECT sort_key AS target_id, size AS n_bases, chunk_no AS new_shard FROM $chunk_steps(target_sizes)

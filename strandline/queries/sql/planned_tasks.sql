-- Each chunk with each shard.
SELECT run_id, chunk_id, shard.shard_id, chunk_path, shard.shard_path, n_bytes
FROM (SELECT *, unnest((SELECT list(index_shards) FROM index_shards)) AS shard FROM run_chunks)

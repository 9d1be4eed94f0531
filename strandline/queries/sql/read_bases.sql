-- The reads as the input of hashed_kmers.
SELECT read_id AS id, NULL::BIGINT AS shard_id, seq FROM query_reads

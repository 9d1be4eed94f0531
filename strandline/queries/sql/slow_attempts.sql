-- The successful attempts that took twice the time that their shard needs for a chunk of their size.
SELECT attempt_id, a.run_id, chunk_id, shard_id, worker, ms AS elapsed_ms,
       n_bytes * (sum(ms) OVER shard / sum(n_bytes) OVER shard) AS expected_ms,
       ms / nullif(expected_ms, 0) AS slowdown
FROM $timed_attempts a JOIN run_chunks USING (chunk_id)
WHERE NOT failed AND ended_at > started_at AND n_bytes > 0
WINDOW shard AS (PARTITION BY shard_id)
QUALIFY slowdown >= 2

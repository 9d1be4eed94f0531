-- The tasks without a successful attempt.
SELECT t.run_id, chunk_id, shard_id, count(attempt_id) AS n_attempts,
       CASE WHEN count(attempt_id) = 0 THEN 'not_started'
            WHEN last(exit_code IS NULL ORDER BY started_at, attempt_id) THEN 'lost'
            ELSE 'failed' END AS state
FROM $planned_tasks t LEFT JOIN (SELECT DISTINCT * FROM task_attempts) USING (chunk_id, shard_id)
GROUP BY t.run_id, chunk_id, shard_id
HAVING count(*) FILTER (exit_code = 0) = 0

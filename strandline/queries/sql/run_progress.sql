-- How far each run has come.
WITH tasks AS (
  SELECT t.run_id, chunk_id, shard_id, bool_or(NOT failed) AS done, count(*) FILTER (failed) AS failures
  FROM $planned_tasks t LEFT JOIN $timed_attempts USING (chunk_id, shard_id) GROUP BY ALL)
SELECT run_id, count(chunk_id) AS n_tasks, count(*) FILTER (done) AS n_done,
       coalesce(sum(failures), 0)::BIGINT AS n_failed, n_done = n_tasks AS complete
FROM (SELECT DISTINCT run_id FROM run_chunks) LEFT JOIN tasks USING (run_id) GROUP BY run_id

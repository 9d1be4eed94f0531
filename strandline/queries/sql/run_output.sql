-- The lines of each task's first successful attempt.
SELECT DISTINCT a.run_id, chunk_id, a.shard_id, attempt_id, line_no, line
FROM (SELECT run_id, chunk_id, shard_id, min(attempt_id) AS attempt_id
      FROM task_attempts WHERE exit_code = 0 GROUP BY ALL) a
JOIN paf_lines USING (attempt_id)
WHERE line != ''

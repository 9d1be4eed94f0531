-- Work and time of each run, per shard and in total.
SELECT CASE WHEN grouping(shard_id) = 1 THEN 'run' ELSE 'shard' END AS scope, run_id, shard_id,
       count(DISTINCT [chunk_id, shard_id]) AS n_tasks, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       coalesce(sum(n), 0)::BIGINT AS n_lines, sum(ms)::BIGINT AS busy_ms,
       floor((epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1000)::BIGINT AS wall_ms
FROM $timed_attempts
LEFT JOIN (SELECT attempt_id, count(*) AS n FROM (SELECT DISTINCT * FROM paf_lines) GROUP BY ALL) USING (attempt_id)
GROUP BY GROUPING SETS ((run_id, shard_id), (run_id))

-- The distinct attempts with their duration and outcome.
SELECT DISTINCT *, coalesce(exit_code != 0, true) AS failed,
       CASE WHEN ended_at > started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) // 1000 ELSE 0 END AS ms
FROM task_attempts

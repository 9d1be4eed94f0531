-- Work and time of each worker in each run.
SELECT run_id, worker, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed, sum(ms)::BIGINT AS busy_ms,
       sum(ms) / nullif(avg(sum(ms)) OVER (PARTITION BY run_id), 0) AS load_ratio
FROM $timed_attempts GROUP BY run_id, worker

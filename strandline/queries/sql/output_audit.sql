-- Whether each successful task's attempts printed whole and equal output.
WITH outputs AS (
  SELECT attempt_id, list(line ORDER BY line_no) AS lines, max(line_no) >= count(*) AS has_gaps
  FROM (SELECT DISTINCT * FROM paf_lines) GROUP BY attempt_id)
SELECT run_id, chunk_id, shard_id, count(*) AS n_successes, coalesce(max(len(lines)), 0) AS n_lines,
       CASE WHEN bool_or(has_gaps) THEN 'missing_lines'
            WHEN bool_or(NOT regexp_full_match(lines[-1], '(([^\t]*\t){11}[0-9]+(\t[^\t:]+:[^\t:]:[^\t]+)*)?\r?'))
              THEN 'cut_short'
            WHEN count(DISTINCT coalesce(lines, [])) > 1 THEN 'disagreeing'
            WHEN n_lines = 0 THEN 'silent'
            ELSE 'ok' END AS status
FROM $timed_attempts LEFT JOIN outputs USING (attempt_id)
WHERE NOT failed GROUP BY run_id, chunk_id, shard_id

-- Runs of equal depth, counted base by base.
WITH depths AS (
  SELECT target_id, pos, count(*) AS depth
  FROM (SELECT target_id, unnest(range(tstart, tend)) AS pos FROM $sound_hits) GROUP BY ALL)
SELECT target_id, min(pos) AS tstart, max(pos) + 1 AS tend, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY target_id, depth ORDER BY pos) AS run FROM depths)
GROUP BY target_id, depth, run

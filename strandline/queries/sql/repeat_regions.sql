-- The stretches that seeds over the repeat limit cover.
WITH flagged AS (
  SELECT *, coalesce(pos > lag(pos) OVER (PARTITION BY target_id ORDER BY pos) + 15, true) AS opens
  FROM $index_entries WHERE occ_global > 100)
SELECT target_id, min(pos) AS tstart, max(pos) + 15 AS tend, count(*) AS n_seeds, max(occ_global) AS max_occ
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY target_id ORDER BY pos) AS region FROM flagged)
GROUP BY target_id, region

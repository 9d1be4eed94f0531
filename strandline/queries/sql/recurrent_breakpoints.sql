-- Clusters of nearby breaks that three or more queries support.
WITH ends AS (
  SELECT query_id, kind, list_sort([[left_target_id, left_pos], [right_target_id, right_pos]]) AS e
  FROM $junctions WHERE kind != 'colinear'),
breaks AS (SELECT query_id, kind, e[1][1] AS target_a, e[2][1] AS target_b, e[1][2] AS a, e[2][2] AS b FROM ends),
pieces AS (
  SELECT *, count(*) FILTER (step_a > 50) OVER (PARTITION BY kind, target_a, target_b ORDER BY a) AS piece
  FROM (SELECT *, a - lag(a) OVER (PARTITION BY kind, target_a, target_b ORDER BY a) AS step_a FROM breaks)),
clusters AS (
  SELECT *, count(*) FILTER (step_b > 50) OVER (PARTITION BY kind, target_a, target_b, piece ORDER BY b) AS cluster
  FROM (SELECT *, b - lag(b) OVER (PARTITION BY kind, target_a, target_b, piece ORDER BY b) AS step_b FROM pieces))
SELECT kind, target_a, target_b, min(a) AS min_a, max(a) AS max_a, min(b) AS min_b, max(b) AS max_b,
       count(DISTINCT query_id) AS n_queries
FROM clusters GROUP BY kind, target_a, target_b, piece, cluster HAVING n_queries >= 3

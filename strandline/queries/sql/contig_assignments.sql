-- Each query's two best targets by covered positions, counted base by base.
WITH hits AS (SELECT *, max(qlen) OVER (PARTITION BY query_id) AS longest FROM $sound_hits),
covering AS (
  SELECT query_id, target_id, count(DISTINCT pos) AS covered
  FROM (SELECT query_id, target_id, unnest(range(qstart, qend)) AS pos FROM hits) GROUP BY ALL),
scoring AS (
  SELECT query_id, target_id, longest, sum(s1) AS score, sum(matchlen) / sum(maplen) AS match_share
  FROM hits GROUP BY ALL)
SELECT query_id, target_id, covered, covered / longest AS covered_share, match_share,
       lead(target_id) OVER best_first AS next_target_id, lead(covered) OVER best_first AS next_covered
FROM covering JOIN scoring USING (query_id, target_id)
WINDOW best_first AS (PARTITION BY query_id ORDER BY covered DESC, score DESC, target_id)
QUALIFY row_number() OVER best_first = 1

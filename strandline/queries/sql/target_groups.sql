-- The targets connected by pairs that two or more queries have as candidates.
WITH RECURSIVE hits AS (SELECT *, max(s1) OVER (PARTITION BY query_id) AS best FROM $sound_hits),
candidates AS (SELECT DISTINCT query_id, target_id FROM hits WHERE 100 * s1::BIGINT >= 80 * best::BIGINT),
links AS (
  SELECT a.target_id AS a, b.target_id AS b FROM candidates a JOIN candidates b USING (query_id)
  GROUP BY ALL HAVING count(*) >= 2),
reachable AS (
  SELECT DISTINCT target_id, target_id AS other FROM hits
  UNION
  SELECT target_id, b FROM reachable JOIN links ON other = a)
SELECT target_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY target_id

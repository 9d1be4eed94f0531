-- Each sample's queries by the taxa of their top hits.
WITH top AS (SELECT * FROM $sound_hits QUALIFY s1 = max(s1) OVER (PARTITION BY sample, query_id)),
queries AS (
  SELECT sample, CASE count(DISTINCT taxon) WHEN 0 THEN 'unlabelled' WHEN 1 THEN 'assigned' ELSE 'ambiguous' END AS status,
         CASE WHEN count(DISTINCT taxon) = 1 THEN max(taxon) END AS taxon
  FROM top LEFT JOIN ref_targets USING (target_id) GROUP BY sample, query_id)
SELECT sample, status, taxon, count(*) AS n_queries, count(*) / sum(count(*)) OVER (PARTITION BY sample) AS share
FROM queries GROUP BY sample, status, taxon

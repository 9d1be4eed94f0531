-- Breadth and depth of primary hits, counted base by base.
WITH targets AS (SELECT target_id, coalesce(length(seq), 0) AS n_bases FROM ref_targets),
hits AS (SELECT * FROM $judged_hits(sound_hits) JOIN targets USING (target_id) WHERE tp = 'P'),
depths AS (
  SELECT target_id, pos, count(*) AS depth
  FROM (SELECT target_id, unnest(range(tstart, least(tend, n_bases))) AS pos FROM hits) GROUP BY ALL)
SELECT target_id, n_bases, (SELECT count(*) FROM hits WHERE hits.target_id = targets.target_id) AS n_hits,
       count(pos) AS covered_bases, coalesce(max(depth), 0) AS max_depth,
       coalesce(sum(depth), 0) / nullif(n_bases, 0) AS mean_depth
FROM targets LEFT JOIN depths USING (target_id) GROUP BY target_id, n_bases

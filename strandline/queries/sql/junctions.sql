-- The breaks between neighbouring primaries of a query.
WITH pieces AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY qstart, qend) AS place
  FROM $judged_hits(sound_hits) WHERE tp = 'P'),
neighbours AS (
  SELECT l.query_id, l.hit_id AS left_hit_id, r.hit_id AS right_hit_id,
         CASE WHEN l.target_id != r.target_id THEN 'translocation' WHEN l.strand != r.strand THEN 'inversion' END AS kind,
         l.target_id AS left_target_id, CASE l.strand WHEN '+' THEN l.tend ELSE l.tstart END AS left_pos,
         r.target_id AS right_target_id, CASE r.strand WHEN '+' THEN r.tstart ELSE r.tend END AS right_pos,
         r.qstart - l.qend AS query_gap,
         CASE WHEN kind IS NOT NULL THEN NULL WHEN l.strand = '+' THEN right_pos - left_pos
              ELSE left_pos - right_pos END AS target_gap
  FROM pieces l JOIN pieces r ON l.query_id = r.query_id AND l.place + 1 = r.place)
SELECT * REPLACE (coalesce(kind, CASE WHEN target_gap - query_gap >= 50 THEN 'deletion'
                                      WHEN target_gap - query_gap > -50 THEN 'colinear'
                                      WHEN target_gap <= -50 THEN 'duplication'
                                      ELSE 'insertion' END) AS kind)
FROM neighbours

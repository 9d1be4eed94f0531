-- Walks through each query of the ranked input, and adds parent, tp, s2, mapq and whether a hit stays.
WITH RECURSIVE ranked AS MATERIALIZED (SELECT * FROM $input),
walk AS (
  SELECT query, rank, rank AS parent, [{'rank': rank, 'lo': qstart, 'hi': qend}] AS primaries
  FROM ranked WHERE rank = 1
  UNION ALL
  SELECT query, rank, coalesce(rival.rank, rank),
         CASE WHEN rival.rank IS NULL THEN primaries || [{'rank': rank, 'lo': qstart, 'hi': qend}] ELSE primaries END
  FROM (SELECT r.query, r.rank, qstart, qend, primaries,
               list_filter(primaries, lambda p:
                 least(p.hi, qend) - greatest(p.lo, qstart) >= least(p.hi - p.lo, qend - qstart) / 2)[1] AS rival
        FROM walk w JOIN ranked r ON r.query = w.query AND r.rank = w.rank + 1)),
marked AS (
  SELECT ranked.*, parent, CASE WHEN parent = rank THEN 'P' ELSE 'S' END AS tp,
         CASE WHEN parent = rank THEN coalesce(max(s1) FILTER (parent != rank) OVER family, 0) END AS s2,
         parent != rank AND 100 * s1::BIGINT >= 80 * max(s1::BIGINT) OVER family AS qualifies
  FROM ranked JOIN walk USING (query, rank)
  WINDOW family AS (PARTITION BY query, parent))
SELECT *,
       CASE WHEN tp = 'S' THEN 0
            ELSE least(60, greatest(0, floor(40 * (1 - s2 / s1) * least(1, cm / 10) * ln(s1))))::INT END AS mapq,
       tp = 'P' OR (qualifies AND count(*) FILTER (qualifies) OVER (PARTITION BY query ORDER BY rank) <= 5) AS stays
FROM marked

-- The distinct stored hits whose values are possible, ranked within their query.
SELECT *, query_id AS query,
       row_number() OVER (PARTITION BY query_id
                          ORDER BY s1 DESC, tname, strand, tstart, qstart, tend, qend, target_id, hit_id)::INT AS rank
FROM (SELECT DISTINCT * FROM chain_hits)
WHERE 0 <= qstart AND qstart < qend AND qend <= qlen AND 0 <= tstart AND tstart < tend AND tend <= tlen
  AND strand IN ('+', '-') AND 0 < matchlen AND matchlen <= maplen AND cm > 0 AND s1 > 0

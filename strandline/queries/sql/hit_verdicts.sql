-- The first check that each stored hit fails.
SELECT hit_id, count(*) AS n_copies,
       CASE WHEN NOT (0 <= qstart AND qstart < qend AND qend <= qlen) THEN 'bad_query_span'
            WHEN NOT (0 <= tstart AND tstart < tend AND tend <= tlen) THEN 'bad_target_span'
            WHEN strand NOT IN ('+', '-') THEN 'bad_strand'
            WHEN NOT (0 < matchlen AND matchlen <= maplen) THEN 'bad_lengths'
            WHEN coalesce(cm, 0) <= 0 OR coalesce(s1, 0) <= 0 THEN 'no_score'
            WHEN t.target_id IS NULL THEN 'unknown_target'
            WHEN tname != name OR tlen != coalesce(length(seq), 0) THEN 'stale_target'
            ELSE 'ok' END AS status
FROM chain_hits h LEFT JOIN ref_targets t ON h.target_id = t.target_id
GROUP BY ALL

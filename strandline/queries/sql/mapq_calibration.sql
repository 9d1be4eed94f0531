-- The labelled primaries and their errors by band of ten mapq points.
SELECT mapq // 10 * 10 AS min_mapq, count(*) AS n_hits, count(*) FILTER (correct = 0) AS n_wrong,
       sum(count(*)) OVER kept / sum(count(*)) OVER () AS kept_share,
       sum(sum(1 - correct)) OVER kept / sum(count(*)) OVER kept AS error_rate
FROM $mapping_qualities JOIN hit_labels USING (hit_id)
WHERE tp = 'P' AND correct IN (0, 1)
GROUP BY min_mapq
WINDOW kept AS (ORDER BY max(mapq) DESC)

-- The seeds and anchors that each power of two admits as the repeat limit.
SELECT pow(2, ceil(log2(occ)))::BIGINT AS max_occ, count(*) AS n_hashes, sum(occ)::BIGINT AS n_seeds,
       sum(sum(occ)) OVER (ORDER BY max(occ)) / sum(sum(occ)) OVER () AS seed_share,
       sum(sum(occ * occ)) OVER (ORDER BY max(occ)) / sum(sum(occ)) OVER () AS anchors_per_seed
FROM (SELECT DISTINCT hash, occ_global AS occ FROM $index_entries)
GROUP BY max_occ

-- Hits and matching bases per day and target.
SELECT reported_at::DATE AS report_day, target_id, count(*) AS n_hits, sum(matchlen)::BIGINT AS matched_bases,
       max(s1) AS best_s1
FROM $sound_hits WHERE reported_at IS NOT NULL GROUP BY ALL

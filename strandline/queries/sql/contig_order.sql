-- Each query's place along its best target.
WITH placed AS (
  SELECT *, row_number() OVER along AS place,
         max(tend) OVER (along ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM $sound_hits WHERE rank = 1
  WINDOW along AS (PARTITION BY sample, target_id ORDER BY tstart, tend, query_id))
SELECT query_id, sample, target_id, place, strand, tstart, tend, tstart - reach AS gap,
       coalesce(tend <= reach, false) AS contained,
       1 + count(*) FILTER (tstart > reach) OVER (PARTITION BY sample, target_id ORDER BY place) AS block_no
FROM placed

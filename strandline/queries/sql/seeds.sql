-- The k-mers of the input that are the smallest in a window of ten valid ones, with their counts.
WITH windows AS (
  SELECT *, CASE WHEN count(*) OVER ahead = 10 THEN min(hash) OVER ahead END AS smallest
  FROM $hashed_kmers(input)
  WINDOW ahead AS (PARTITION BY id ORDER BY pos RANGE BETWEEN CURRENT ROW AND 9 FOLLOWING)),
chosen AS (
  SELECT id, pos, hash, rev, shard_id FROM windows
  QUALIFY hash = max(smallest) OVER (PARTITION BY id ORDER BY pos RANGE BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT *, count(*) OVER (PARTITION BY hash, shard_id) AS occ_shard, count(*) OVER (PARTITION BY hash) AS occ_global
FROM chosen

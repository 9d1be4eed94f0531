-- Each query's best hit, and how many hits and shards it has.
SELECT query_id, hit_id, target_id, strand, tstart, tend, s1,
       count(*) OVER own AS n_hits, count(DISTINCT shard_id) OVER own AS n_shards
FROM $sound_hits WINDOW own AS (PARTITION BY query_id) QUALIFY rank = 1

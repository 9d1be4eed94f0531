-- Each query's three best hits.
SELECT query_id, rank, hit_id, qname, tname, target_id, strand, qstart, qend, tstart, tend, s1
FROM $sound_hits WHERE rank <= 3

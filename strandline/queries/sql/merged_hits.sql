-- One ranking per query over all shards.
SELECT run_id, qname, rank, qlen, qstart, qend, strand, tname, tlen, tstart, tend, matchlen, maplen,
       mapq, tp, cm, s1, s2
FROM $judged_hits(shard_hits) WHERE stays

-- The distinct scored hits of each run, ranked within their query.
SELECT *, run_id || ' ' || qname AS query,
       row_number() OVER (PARTITION BY run_id, qname ORDER BY s1 DESC, tname, strand, tstart, qstart, tend, qend,
                          cm, matchlen, maplen, qlen, tlen)::INT AS rank
FROM (SELECT DISTINCT run_id, qname, qlen, qstart, qend, strand, tname, tlen, tstart, tend, matchlen, maplen, cm, s1
      FROM $paf_hits WHERE cm > 0 AND s1 > 0)

-- The stored hits as eight-field records.
SELECT qname AS ctgname, try_cast(qlen AS INT) AS qlen, try_cast(qstart AS INT) AS qstart,
       try_cast(qend AS INT) AS qend, tname AS refname, try_cast(matchlen AS INT) AS matchlen,
       try_cast(maplen AS INT) AS maplen, s1 AS s1score
FROM (SELECT DISTINCT * FROM chain_hits)

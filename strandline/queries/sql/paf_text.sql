-- The stored hits as PAF lines.
SELECT concat_ws(chr(9), regexp_split_to_array(qname, '[\t\r\n]')[1], qlen, qstart, qend, strand,
                 regexp_split_to_array(tname, '[\t\r\n]')[1], tlen, tstart, tend, matchlen, maplen, 255,
                 'cm:i:' || cm, 's1:i:' || s1) AS line
FROM (SELECT DISTINCT * FROM chain_hits)

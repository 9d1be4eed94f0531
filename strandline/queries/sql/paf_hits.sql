-- The output lines that are hits, with typed fields and tags.
WITH split AS (
  SELECT DISTINCT attempt_id, line_no, run_id, shard_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM paf_lines),
typed AS (
  SELECT attempt_id, line_no, run_id, shard_id,
         f[1] AS qname, try_cast(f[2] AS BIGINT) AS qlen, try_cast(f[3] AS BIGINT) AS qstart,
         try_cast(f[4] AS BIGINT) AS qend, f[5] AS strand, f[6] AS tname, try_cast(f[7] AS BIGINT) AS tlen,
         try_cast(f[8] AS BIGINT) AS tstart, try_cast(f[9] AS BIGINT) AS tend,
         try_cast(f[10] AS BIGINT) AS matchlen, try_cast(f[11] AS BIGINT) AS maplen, try_cast(f[12] AS INT) AS mapq,
         substr(list_filter(f[13:], lambda t: t ^@ 'tp:A:')[1], 6) AS tp,
         substr(list_filter(f[13:], lambda t: t ^@ 'cm:i:')[1], 6) AS cm,
         substr(list_filter(f[13:], lambda t: t ^@ 's1:i:')[1], 6) AS s1,
         substr(list_filter(f[13:], lambda t: t ^@ 's2:i:')[1], 6) AS s2,
         substr(list_filter(f[13:], lambda t: t ^@ 'dv:f:')[1], 6) AS dv,
         list_filter(f[13:], lambda t: NOT regexp_matches(t, '^(tp:A|cm:i|s1:i|s2:i|dv:f):')) AS other_tags
  FROM split
  WHERE len(list_filter(f[2:4] || f[7:12], lambda n: regexp_full_match(n, '[0-9]{1,18}'))) = 9)
SELECT * REPLACE (
  CASE WHEN length(tp) = 1 THEN tp END AS tp,
  CASE WHEN regexp_full_match(cm, '[0-9]{1,9}') THEN cm::INT END AS cm,
  CASE WHEN regexp_full_match(s1, '[0-9]{1,9}') THEN s1::INT END AS s1,
  CASE WHEN regexp_full_match(s2, '[0-9]{1,9}') THEN s2::INT END AS s2,
  CASE WHEN regexp_full_match(dv, '[0-9]+(\.[0-9]+)?') THEN dv::DOUBLE END AS dv,
  coalesce(array_to_string(other_tags, chr(9)), '') AS other_tags)
FROM typed
WHERE strand IN ('+', '-') AND qstart < qend AND qend <= qlen AND tstart < tend AND tend <= tlen AND mapq <= 255

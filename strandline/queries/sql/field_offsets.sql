-- Fields 0, 5 and 14 of each output line, and where they start.
SELECT attempt_id, line_no, n,
       CASE WHEN len(f) > n THEN (n + coalesce(list_sum(list_transform(f[:n], lambda v: length(v))), 0))::INT
       END AS start_offset,
       f[n + 1] AS field_value
FROM (SELECT attempt_id, line_no, string_split(line, chr(9)) AS f, unnest([0, 5, 14]) AS n
      FROM (SELECT DISTINCT * FROM paf_lines))

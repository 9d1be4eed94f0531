-- The structural status of every group of lines.
SELECT 'fastq' AS format, file_id, min(line_no) AS first_line, count(*) AS n_lines,
       CASE WHEN NOT list_has_all(list(line_no % 4), [0, 1, 3]) THEN 'incomplete'
            WHEN NOT arg_min(line, line_no) ^@ '@' THEN 'bad_header'
            ELSE 'ok' END AS status
FROM fastq_lines GROUP BY file_id, line_no // 4
UNION ALL
SELECT 'fasta', file_id, min(line_no), count(*),
       CASE WHEN headers = 0 THEN 'bad_header' WHEN count(*) = 1 THEN 'incomplete' ELSE 'ok' END
FROM (SELECT *, count(*) FILTER (line ^@ '>') OVER (PARTITION BY file_id ORDER BY line_no) AS headers
      FROM fasta_lines)
GROUP BY file_id, headers

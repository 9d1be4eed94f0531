-- Each whole group of four lines that starts with '@'.
WITH trimmed AS (
  SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS line,
         (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1) // 4 AS record_no
  FROM fastq_lines),
records AS (
  SELECT file_id, record_no, list(line ORDER BY line_no) AS lines, sum(strlen(line) + 1)::BIGINT AS n_bytes
  FROM trimmed GROUP BY ALL)
SELECT file_id, record_no, substr(split_part(lines[1], ' ', 1), 2) AS name,
       CASE WHEN contains(lines[1], ' ') THEN substr(lines[1], instr(lines[1], ' ') + 1) END AS description,
       lines[2] AS seq, lines[4] AS qual, n_bytes
FROM records WHERE len(lines) = 4 AND lines[1] ^@ '@'

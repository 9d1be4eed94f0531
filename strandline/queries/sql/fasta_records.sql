-- Each FASTA record with its lines put together.
WITH trimmed AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS line FROM fasta_lines),
framed AS (
  SELECT *, count(*) FILTER (line ^@ '>') OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no
  FROM trimmed),
records AS (
  SELECT file_id, record_no, arg_min(line, line_no) AS header,
         coalesce(string_agg(line, '' ORDER BY line_no) FILTER (NOT line ^@ '>'), '') AS seq,
         sum(strlen(line) + 1)::BIGINT AS n_bytes
  FROM framed WHERE record_no >= 0 GROUP BY ALL)
SELECT file_id, record_no, substr(split_part(header, ' ', 1), 2) AS name,
       CASE WHEN contains(header, ' ') THEN substr(header, instr(header, ' ') + 1) END AS description,
       seq, n_bytes
FROM records

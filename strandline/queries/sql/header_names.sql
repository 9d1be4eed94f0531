-- The name in each FASTA header, and how often its file has it.
SELECT *, substr(marked_name, 2) AS name, count(*) OVER (PARTITION BY file_id, marked_name) AS n_same
FROM (SELECT file_id, line_no, split_part(regexp_replace(line, '\r$', ''), ' ', 1) AS marked_name
      FROM fasta_lines WHERE line ^@ '>')

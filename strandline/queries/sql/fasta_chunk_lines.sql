-- The lines of the FASTA chunk files.
SELECT chunk_no, row_number() OVER (PARTITION BY chunk_no ORDER BY place, slot) - 1 AS line_no, line
FROM (SELECT chunk_no, place, unnest(lines) AS line, unnest(range(2)) AS slot FROM $chunk_steps(reads_as_fasta))

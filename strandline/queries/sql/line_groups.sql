-- FASTQ lines in fours and FASTA lines in twos.
SELECT n, file_id, line_no // n AS record_no,
       max(line) FILTER (line_no % n = 0) AS line0, max(line) FILTER (line_no % n = 1) AS line1,
       max(line) FILTER (line_no % n = 2) AS line2, max(line) FILTER (line_no % n = 3) AS line3
FROM (SELECT 4 AS n, * FROM fastq_lines UNION ALL SELECT 2, * FROM fasta_lines)
GROUP BY ALL

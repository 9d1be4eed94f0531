-- Every good record on one line.
SELECT 'fastq' AS format, file_id, record_no, '@' || name || ' ' || seq || ' ' || qual AS record
FROM $fastq_records
UNION ALL
SELECT 'fasta', file_id, record_no, '>' || name || ' ' || seq FROM $fasta_records

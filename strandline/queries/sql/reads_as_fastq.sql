-- The input of chunk_steps for writing the reads as FASTQ.
SELECT 0 AS batch, read_id AS sort_key, ['@' || title, seq, '+', qual] AS lines,
       strlen(title || seq || qual) + 6 AS size, 32 AS n_chunks
FROM $printable_reads WHERE seq IS NOT NULL AND qual IS NOT NULL

-- The input of chunk_steps for writing the reads as FASTA.
SELECT 0 AS batch, read_id AS sort_key, ['>' || title, seq] AS lines, strlen(title || seq) + 3 AS size,
       32 AS n_chunks
FROM $printable_reads WHERE seq IS NOT NULL

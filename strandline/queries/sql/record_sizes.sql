-- The input of chunk_steps for cutting each FASTA file into eight chunks.
SELECT file_id AS batch, record_no AS sort_key, n_bytes AS size, 8 AS n_chunks FROM $fasta_records

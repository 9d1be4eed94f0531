-- The input of chunk_steps for cutting all FASTA records into four shards.
SELECT *, 0 AS batch, [file_id, record_no] AS sort_key, length(seq) AS size, 4 AS n_chunks FROM $fasta_records

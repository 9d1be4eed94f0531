-- The chunk of each FASTA record.
SELECT batch AS file_id, sort_key AS record_no, size AS n_bytes, bytes_before, chunk_no
FROM $chunk_steps(record_sizes)

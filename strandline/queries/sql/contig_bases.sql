-- The sharded FASTA records as the input of hashed_kmers.
SELECT place AS id, chunk_no AS shard_id, seq, file_id, record_no, name FROM $chunk_steps(contig_sizes)

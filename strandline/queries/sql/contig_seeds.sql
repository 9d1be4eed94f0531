-- The seeds of the FASTA records, from their whole sequences.
SELECT file_id, record_no, pos, hash, rev FROM $seeds(contig_bases) JOIN $contig_bases USING (id)

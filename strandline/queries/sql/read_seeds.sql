-- The seeds of the reads.
SELECT id AS read_id, pos, hash, rev FROM $seeds(read_bases)

-- The rows of the index.
SELECT * RENAME (id AS target_id) FROM $seeds(target_bases)

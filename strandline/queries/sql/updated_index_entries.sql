-- The rows of the index after the feed of changes.
SELECT * RENAME (id AS target_id) FROM $seeds(updated_target_bases)

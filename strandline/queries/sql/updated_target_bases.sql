-- The database after its feed of changes, as the input of hashed_kmers.
WITH winners AS (
  SELECT * FROM target_changes
  WHERE op = 'delete' OR (op = 'upsert' AND name IS NOT NULL AND shard_id IS NOT NULL AND seq IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT target_id AS id, shard_id, seq FROM ref_targets ANTI JOIN winners USING (target_id)
UNION ALL
SELECT target_id, shard_id, seq FROM winners WHERE op = 'upsert'

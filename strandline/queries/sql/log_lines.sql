-- Each line of each attempt's stderr, under its log name.
WITH logs AS (
  SELECT DISTINCT attempt_id, chunk_id, shard_id, regexp_extract_all(stderr, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS lines
  FROM task_attempts)
SELECT attempt_id, chunk_id, shard_id,
       coalesce(log_prefix, '') || regexp_replace(string_split(shard_path, '/')[-1], '\.[^.]*$', '')
         || '_' || string_split(chunk_path, '/')[-1] || '.log' AS log_name,
       unnest(range(len(lines))) AS line_no, rtrim(unnest(lines), chr(13) || chr(10)) AS line
FROM logs LEFT JOIN run_chunks USING (chunk_id) LEFT JOIN index_shards USING (shard_id)

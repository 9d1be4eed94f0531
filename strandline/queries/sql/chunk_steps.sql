-- Walks through each batch of the input (batch, sort_key, size, n_chunks) one record at a time.
WITH RECURSIVE placed AS MATERIALIZED (
  SELECT *, row_number() OVER in_order AS place, (sum(size) OVER in_order - size)::BIGINT AS bytes_before,
         sum(size) OVER (PARTITION BY batch) AS total
  FROM $input
  WINDOW in_order AS (PARTITION BY batch ORDER BY sort_key)),
walk AS (
  SELECT batch, place, 0 AS chunk_no FROM placed WHERE place = 1
  UNION ALL
  SELECT p.batch, p.place,
         chunk_no + (chunk_no < n_chunks - 1 AND bytes_before >= ceil(total * (chunk_no + 1) / n_chunks))::INT
  FROM walk w JOIN placed p ON p.batch = w.batch AND p.place = w.place + 1)
SELECT * FROM placed JOIN walk USING (batch, place)

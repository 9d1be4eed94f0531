-- Size and base content of each FASTA file.
WITH sized AS (
  SELECT file_id, length(seq) AS n,
         len(regexp_extract_all(seq, '[ACGTacgt]')) AS acgt, len(regexp_extract_all(seq, '[GCgc]')) AS gc,
         row_number() OVER longest_first AS place,
         2 * sum(length(seq)) OVER longest_first >= sum(length(seq)) OVER (PARTITION BY file_id) AS holds_half
  FROM $fasta_records
  WINDOW longest_first AS (PARTITION BY file_id ORDER BY length(seq) DESC, record_no))
SELECT file_id, count(*) AS n_records, sum(n)::BIGINT AS n_bases, max(n) AS longest,
       CASE WHEN sum(n) > 0 THEN arg_min(n, place) FILTER (holds_half) END AS n50,
       CASE WHEN sum(n) > 0 THEN min(place) FILTER (holds_half) END AS l50,
       sum(n - acgt)::BIGINT AS n_other, sum(gc) / nullif(sum(acgt), 0) AS gc_share
FROM sized GROUP BY file_id

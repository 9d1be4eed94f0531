-- The reads without line breaks, with name and description as one title.
SELECT read_id, regexp_replace(name || coalesce(' ' || description, ''), '[\r\n]', '', 'g') AS title,
       regexp_replace(seq, '[\r\n]', '', 'g') AS seq, regexp_replace(qual, '[\r\n]', '', 'g') AS qual
FROM query_reads

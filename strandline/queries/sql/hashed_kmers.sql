-- Every valid 15-mer of the input (id, shard_id, seq), in its smaller form and with its hash.
WITH letters AS (
  SELECT id, shard_id, string_split(translate(seq, 'acgt', 'ACGT'), '') AS letters FROM $input),
words AS (
  SELECT id, shard_id, pos,
         string_agg(letter, '') OVER (PARTITION BY id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS word
  FROM (SELECT id, shard_id, unnest(range(len(letters))) AS pos, unnest(letters) AS letter FROM letters)),
stranded AS (
  SELECT id, shard_id, pos, least(word, other) AS kmer, other < word AS rev
  FROM (SELECT *, reverse(translate(word, 'ACGT', 'TGCA')) AS other FROM words)
  WHERE regexp_full_match(word, '[ACGT]{15}')),
coded AS (
  SELECT *, list_reduce(list_transform(string_split(kmer, ''), lambda c: instr('ACGT', c) - 1),
                        lambda code, digit: 4 * code + digit) AS x
  FROM stranded),
step1 AS (SELECT * REPLACE (((~x) + (x << 21)) & 1073741823 AS x) FROM coded),
step2 AS (SELECT * REPLACE ((xor(x, x >> 24) * 265) & 1073741823 AS x) FROM step1),
step3 AS (SELECT * REPLACE ((xor(x, x >> 14) * 21) & 1073741823 AS x) FROM step2),
step4 AS (SELECT * REPLACE (xor(x, x >> 28) AS x) FROM step3)
SELECT id, shard_id, pos, kmer, rev, (x + (x << 31)) & 1073741823 AS hash FROM step4

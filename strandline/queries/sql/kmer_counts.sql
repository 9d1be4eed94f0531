-- The reads' k-mers, counted on both strands.
SELECT kmer, hash, count(*) AS n, count(*) FILTER (rev) AS n_rev FROM $hashed_kmers(read_bases) GROUP BY ALL

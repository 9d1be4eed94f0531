-- The seeds whose count in the database differs after the feed of changes, found by counting both anew.
WITH old AS (SELECT hash, count(*) AS n FROM $index_entries GROUP BY hash),
new AS (SELECT hash, count(*) AS n FROM $updated_index_entries GROUP BY hash)
SELECT hash, coalesce(old.n, 0) AS occ_before, coalesce(new.n, 0) AS occ_after,
       CASE WHEN new.n IS NULL THEN 'gone'
            WHEN (occ_before > 100) != (occ_after > 100) THEN if(occ_after > 100, 'masked', 'unmasked')
            WHEN old.n IS NULL THEN 'new'
            ELSE 'recounted' END AS effect
FROM old FULL JOIN new USING (hash)
WHERE old.n IS DISTINCT FROM new.n

-- Recomputed attribute hash next to the stored one.
SELECT fileuid, upper(sha256(userattr)) AS attrhash, attrhash AS stored_attrhash,
       coalesce(upper(sha256(userattr)) = attrhash, false) AS matches
FROM file_catalog

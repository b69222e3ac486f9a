-- Every file id of the command log looked up among live catalog rows.
WITH k AS (SELECT DISTINCT lower(fileuid) AS key_text FROM file_commands WHERE fileuid IS NOT NULL),
live AS (SELECT * FROM file_catalog WHERE NOT isdeleted)
SELECT k.key_text,
  CAST(CASE WHEN NOT regexp_full_match(k.key_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 422 WHEN f.fileuid IS NULL THEN 404 ELSE 200 END AS INTEGER) AS status,
  f.fileuid, f.accountuid, f.isdir, f.islink, f.filesize, f.checksum, f.userattr, f.attrhash,
  f.changetime, f.modifytime, f.accesstime, f.createtime
FROM k LEFT JOIN live f ON lower(f.fileuid) = k.key_text AND regexp_full_match(k.key_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')

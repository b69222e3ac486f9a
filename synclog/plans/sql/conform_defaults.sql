-- The full row a fresh insert stores for each create command.
WITH c AS (SELECT DISTINCT ON (seq) * FROM file_commands WHERE op = 'create' ORDER BY seq)
SELECT seq,
  CASE WHEN regexp_full_match(fileuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(fileuid) ELSE fileuid END AS fileuid,
  CASE WHEN regexp_full_match(accountuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(accountuid) ELSE accountuid END AS accountuid,
  coalesce(isdir, false) AS isdir, coalesce(islink, false) AS islink, false AS isdeleted,
  coalesce(filesize, 0) AS filesize,
  coalesce(checksum, 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') AS checksum,
  coalesce(userattr, '{}') AS userattr, upper(sha256(coalesce(userattr, '{}'))) AS attrhash,
  coalesce(changetime, request_time) AS changetime, modifytime, accesstime,
  coalesce(createtime, request_time) AS createtime,
  list_filter([CASE WHEN accountuid IS NULL THEN 'accountuid' END, CASE WHEN fileuid IS NULL THEN 'fileuid' END], lambda x: x IS NOT NULL) AS violations
FROM c

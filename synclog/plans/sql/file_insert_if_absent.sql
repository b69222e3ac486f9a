-- The first create per new file id, stored with defaults, where no row exists at all.
WITH c AS (
  SELECT DISTINCT ON (lower(fileuid)) * FROM file_commands
  WHERE op = 'create' AND regexp_full_match(fileuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND regexp_full_match(accountuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  ORDER BY lower(fileuid), seq
)
SELECT seq, lower(fileuid) AS fileuid, lower(accountuid) AS accountuid,
  coalesce(isdir, false) AS isdir, coalesce(islink, false) AS islink, false AS isdeleted,
  coalesce(filesize, 0) AS filesize,
  coalesce(checksum, 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') AS checksum,
  coalesce(userattr, '{}') AS userattr, upper(sha256(coalesce(userattr, '{}'))) AS attrhash,
  coalesce(changetime, request_time) AS changetime, modifytime, accesstime,
  coalesce(createtime, request_time) AS createtime
FROM c WHERE lower(fileuid) NOT IN (SELECT lower(fileuid) FROM file_catalog)

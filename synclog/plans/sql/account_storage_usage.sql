-- Files and bytes per account; content shared within an account counts once.
WITH ids AS (SELECT accountuid FROM account_registry UNION SELECT accountuid FROM file_catalog)
SELECT accountuid,
  accountuid IN (SELECT accountuid FROM account_registry) AS known,
  (SELECT count(*) FROM file_catalog f WHERE f.accountuid = ids.accountuid AND NOT isdeleted) AS live_files,
  (SELECT count(*) FROM file_catalog f WHERE f.accountuid = ids.accountuid AND isdeleted) AS deleted_files,
  CAST((SELECT coalesce(sum(filesize), 0) FROM file_catalog f WHERE f.accountuid = ids.accountuid AND NOT isdeleted) AS BIGINT) AS file_bytes,
  CAST((SELECT coalesce(sum(c.size), 0) FROM content_registry c WHERE EXISTS (
     SELECT 1 FROM file_catalog f WHERE f.accountuid = ids.accountuid AND NOT f.isdeleted AND f.checksum = c.name)) AS BIGINT) AS stored_bytes
FROM ids

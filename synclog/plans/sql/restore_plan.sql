-- Each file's state as of a past journal entry, compared with the catalog and the object store.
WITH p AS (
  SELECT cursor AS j FROM sync_requests
  WHERE cursor >= 0 AND regexp_full_match(deviceuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    AND (accountuid IS NULL OR regexp_full_match(accountuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    AND (accountuid IS NOT NULL OR len(fileuids) > 0)
    AND coalesce(len(list_filter(fileuids, lambda x: x IS NULL OR NOT regexp_full_match(x, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))), 0) = 0
  ORDER BY request_id LIMIT 1
), e AS (
  SELECT fileuid, journalid, CASE WHEN json_valid(changes) AND json_type(changes) = 'OBJECT' THEN changes END AS c
  FROM change_journal, p WHERE journalid <= p.j
), typed AS (
  SELECT fileuid, journalid, coalesce(json_type(c, '$.isdeleted') = 'BOOLEAN' AND c ->> '$.isdeleted' = 'true', false) AS gone,
    CASE WHEN json_type(c, '$.checksum') = 'VARCHAR' THEN c ->> '$.checksum' END AS checksum
  FROM e
), past AS (
  SELECT fileuid, max(journalid) AS journalid, arg_max(gone, journalid) AS deleted,
    arg_max(checksum, journalid) FILTER (checksum IS NOT NULL) AS checksum
  FROM typed GROUP BY fileuid
)
SELECT past.fileuid, past.journalid, past.deleted, past.checksum,
  f.fileuid IS NULL OR f.isdeleted <> past.deleted OR coalesce(f.checksum <> past.checksum, false) AS differs,
  past.checksum IS NOT NULL AND (past.checksum IN (SELECT name FROM blob_objects)
    OR past.checksum = 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') AS restorable
FROM past LEFT JOIN file_catalog f ON f.fileuid = past.fileuid

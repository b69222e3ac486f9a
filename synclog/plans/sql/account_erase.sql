-- Rows removed with deleted accounts, and the content that only those rows used.
WITH e AS (
  SELECT *, CASE WHEN json_valid(changes) AND json_type(changes) = 'OBJECT' THEN changes END AS c FROM change_journal
), files AS (
  SELECT *, coalesce(accountuid IN (SELECT accountuid FROM account_registry WHERE isdeleted), false) AS gone FROM file_catalog
), entries AS (
  SELECT journalid, CASE WHEN json_type(c, '$.checksum') = 'VARCHAR' THEN c ->> '$.checksum' END AS checksum,
    coalesce(accountuid IN (SELECT accountuid FROM account_registry WHERE isdeleted), false)
      OR coalesce(fileuid IN (SELECT fileuid FROM files WHERE gone), false) AS gone
  FROM e
), unused AS (
  SELECT checksum AS name FROM (SELECT checksum, gone FROM files UNION ALL SELECT checksum, gone FROM entries)
  WHERE checksum IS NOT NULL GROUP BY checksum HAVING bool_and(gone)
)
SELECT 'account_registry' AS table_name, accountuid AS row_key FROM account_registry WHERE isdeleted
UNION ALL SELECT 'file_catalog', fileuid FROM files WHERE gone
UNION ALL SELECT 'change_journal', CAST(journalid AS VARCHAR) FROM entries WHERE gone
UNION ALL SELECT 'content_registry', name FROM content_registry WHERE name IN (SELECT name FROM unused)
UNION ALL SELECT 'blob_objects', name FROM blob_objects WHERE name IN (SELECT name FROM unused)

-- Child rows whose value has no parent row, for each expected relationship.
SELECT 'file_catalog.accountuid' AS relation, fileuid AS child_key, accountuid AS value FROM file_catalog
 WHERE accountuid IS NOT NULL AND accountuid NOT IN (SELECT accountuid FROM account_registry WHERE accountuid IS NOT NULL)
UNION ALL
SELECT 'change_journal.fileuid', CAST(journalid AS VARCHAR), fileuid FROM change_journal
 WHERE fileuid IS NOT NULL AND fileuid NOT IN (SELECT fileuid FROM file_catalog WHERE fileuid IS NOT NULL)
UNION ALL
SELECT 'change_journal.accountuid', CAST(journalid AS VARCHAR), accountuid FROM change_journal
 WHERE accountuid IS NOT NULL AND accountuid NOT IN (SELECT accountuid FROM account_registry WHERE accountuid IS NOT NULL)
UNION ALL
SELECT 'account_registry.rootfileuid', accountuid, rootfileuid FROM account_registry
 WHERE rootfileuid IS NOT NULL AND rootfileuid NOT IN (SELECT fileuid FROM file_catalog WHERE fileuid IS NOT NULL)
UNION ALL
SELECT 'file_catalog.checksum', fileuid, checksum FROM file_catalog
 WHERE checksum IS NOT NULL AND checksum NOT IN (SELECT name FROM content_registry WHERE name IS NOT NULL)
UNION ALL
SELECT 'content_registry.name', name, name FROM content_registry
 WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM blob_objects WHERE name IS NOT NULL)

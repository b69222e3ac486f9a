-- Full history of every file named in any sync request, ranked per file.
WITH f AS (
  SELECT DISTINCT lower(x) AS fileuid
  FROM (SELECT unnest(fileuids) AS x FROM sync_requests)
  WHERE regexp_full_match(x, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)
SELECT j.journalid, j.fileuid, j.accountuid, j.deviceuid, j.changes, j.changetime,
       CAST(row_number() OVER (PARTITION BY j.fileuid ORDER BY j.journalid) AS INTEGER) AS rank
FROM change_journal j
WHERE lower(j.fileuid) IN (SELECT fileuid FROM f)

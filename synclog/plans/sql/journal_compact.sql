-- Drop old entries followed by one of their own device, or by entries of two or more others.
WITH p AS (
  SELECT cursor AS j FROM sync_requests
  WHERE cursor >= 0 AND regexp_full_match(deviceuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    AND (accountuid IS NULL OR regexp_full_match(accountuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    AND (accountuid IS NOT NULL OR len(fileuids) > 0)
    AND coalesce(len(list_filter(fileuids, lambda x: x IS NULL OR NOT regexp_full_match(x, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))), 0) = 0
  ORDER BY request_id LIMIT 1
), later AS (
  SELECT e.journalid, count(DISTINCT n.deviceuid) AS devices, bool_or(n.deviceuid = e.deviceuid) AS own
  FROM change_journal e JOIN change_journal n
    ON n.fileuid = e.fileuid AND n.accountuid = e.accountuid AND n.journalid > e.journalid
  GROUP BY e.journalid
)
SELECT e.journalid, e.fileuid, e.accountuid, e.deviceuid, e.changes, e.changetime
FROM change_journal e CROSS JOIN p LEFT JOIN later l ON l.journalid = e.journalid
WHERE e.journalid > p.j OR l.journalid IS NULL OR (NOT l.own AND l.devices = 1)

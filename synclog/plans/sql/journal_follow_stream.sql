-- Newest entry per file after the first valid request's cursor, for its account (all when none).
WITH valid AS (
  SELECT request_id, mode, cursor,
         lower(deviceuid) AS d,
         lower(accountuid) AS a,
         CASE WHEN len(fileuids) > 0 THEN list_distinct(list_transform(fileuids, lambda x: lower(x))) END AS f
  FROM sync_requests
  WHERE cursor >= 0
    AND coalesce(regexp_full_match(deviceuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
    AND (accountuid IS NULL OR regexp_full_match(accountuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
    AND coalesce(list_bool_and(list_transform(fileuids, lambda x: coalesce(regexp_full_match(x, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false))), true)
    AND (accountuid IS NOT NULL OR coalesce(len(fileuids), 0) > 0)
),
r AS (SELECT * FROM valid ORDER BY request_id LIMIT 1)
SELECT DISTINCT ON (j.fileuid) j.journalid, j.fileuid, j.accountuid, j.changes, j.changetime
FROM change_journal j, r
WHERE j.journalid > r.cursor AND (r.a IS NULL OR lower(j.accountuid) = r.a)
ORDER BY j.fileuid, j.journalid DESC

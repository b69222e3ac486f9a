-- Every valid request answered at once: 50 newest for tail, newest per file for latest.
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
hits AS (
  SELECT r.request_id, r.mode, j.journalid, j.fileuid, j.accountuid, j.changes, j.changetime
  FROM valid r JOIN change_journal j ON j.journalid > r.cursor AND lower(j.deviceuid) IS DISTINCT FROM r.d AND (r.a IS NULL OR lower(j.accountuid) = r.a) AND (r.f IS NULL OR list_contains(r.f, lower(j.fileuid)))
),
tail AS (
  SELECT * FROM hits WHERE mode = 'tail'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY journalid DESC) <= 50
),
latest AS (
  SELECT * FROM hits WHERE mode = 'latest'
  QUALIFY row_number() OVER (PARTITION BY request_id, fileuid ORDER BY journalid DESC) = 1
)
SELECT request_id, journalid, fileuid, accountuid, changes, changetime FROM tail
UNION ALL
SELECT request_id, journalid, fileuid, accountuid, changes, changetime FROM latest

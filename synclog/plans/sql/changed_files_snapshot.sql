-- High-water entries after the cursor joined to the current catalog rows.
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
r AS (SELECT * FROM valid ORDER BY request_id LIMIT 1),
hw AS (
  SELECT j.fileuid, max(j.journalid) AS journalid
  FROM change_journal j, r WHERE j.journalid > r.cursor GROUP BY j.fileuid
)
SELECT hw.journalid, f.fileuid, f.accountuid, f.isdir, f.islink, f.isdeleted, f.filesize, f.checksum,
       f.userattr, f.attrhash, f.changetime, f.modifytime, f.accesstime, f.createtime
FROM hw LEFT JOIN file_catalog f ON f.fileuid = hw.fileuid

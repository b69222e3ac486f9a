-- Entries that the journal lacks to tell every file's present state.
WITH e AS (
  SELECT *, CASE WHEN json_valid(changes) AND json_type(changes) = 'OBJECT' THEN changes END AS c FROM change_journal
), typed AS (
  SELECT fileuid, journalid, coalesce(json_type(c, '$.isdeleted') = 'BOOLEAN' AND c ->> '$.isdeleted' = 'true', false) AS gone,
    CASE WHEN json_type(c, '$.checksum') = 'VARCHAR' THEN c ->> '$.checksum' END AS checksum,
    CASE WHEN json_type(c, '$.attrhash') = 'VARCHAR' THEN c ->> '$.attrhash' END AS attrhash
  FROM e
), told AS (
  SELECT fileuid, arg_max(gone, journalid) AS gone, arg_max(checksum, journalid) FILTER (checksum IS NOT NULL) AS checksum,
    arg_max(attrhash, journalid) FILTER (attrhash IS NOT NULL) AS attrhash
  FROM typed GROUP BY fileuid
)
SELECT (SELECT coalesce(max(journalid), 0) FROM change_journal) + row_number() OVER (ORDER BY f.fileuid) AS journalid,
  f.fileuid, f.accountuid, '00000000-0000-0000-0000-000000000000' AS deviceuid,
  CASE WHEN f.isdeleted THEN '{"isdeleted":true}' ELSE '{"checksum":"' || f.checksum || '","attrhash":"' || f.attrhash
    || '","changetime":' || f.changetime || ',"createtime":' || f.createtime || '}' END AS changes, f.changetime
FROM file_catalog f LEFT JOIN told t ON t.fileuid = f.fileuid
WHERE CASE WHEN f.isdeleted THEN NOT coalesce(t.gone, false)
  ELSE coalesce(t.gone, false) OR t.checksum IS DISTINCT FROM f.checksum OR t.attrhash IS DISTINCT FROM f.attrhash END

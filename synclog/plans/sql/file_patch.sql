-- Existing files touched by commands, each column overwritten by its latest supplier.
WITH t AS (SELECT *, lower(fileuid) AS k FROM file_commands WHERE regexp_full_match(fileuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
ev AS (SELECT k, seq, CASE WHEN userattr IS NOT NULL THEN upper(sha256(userattr)) ELSE attrhash END AS a FROM t),
f AS (SELECT *, lower(fileuid) AS k FROM file_catalog WHERE lower(fileuid) IN (SELECT k FROM t)),
p AS (
  SELECT f.*,
  (SELECT accountuid FROM t WHERE t.k = f.k AND t.accountuid IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_accountuid,
  (SELECT isdir FROM t WHERE t.k = f.k AND t.isdir IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_isdir,
  (SELECT islink FROM t WHERE t.k = f.k AND t.islink IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_islink,
  (SELECT filesize FROM t WHERE t.k = f.k AND t.filesize IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_filesize,
  (SELECT checksum FROM t WHERE t.k = f.k AND t.checksum IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_checksum,
  (SELECT userattr FROM t WHERE t.k = f.k AND t.userattr IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_userattr,
  (SELECT changetime FROM t WHERE t.k = f.k AND t.changetime IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_changetime,
  (SELECT modifytime FROM t WHERE t.k = f.k AND t.modifytime IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_modifytime,
  (SELECT accesstime FROM t WHERE t.k = f.k AND t.accesstime IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_accesstime,
  (SELECT createtime FROM t WHERE t.k = f.k AND t.createtime IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_createtime,
  (SELECT a FROM ev WHERE ev.k = f.k AND ev.a IS NOT NULL ORDER BY seq DESC LIMIT 1) AS p_attrhash
  FROM f
)
SELECT fileuid, coalesce(p_accountuid, accountuid) AS accountuid, coalesce(p_isdir, isdir) AS isdir,
  coalesce(p_islink, islink) AS islink, isdeleted, coalesce(p_filesize, filesize) AS filesize,
  coalesce(p_checksum, checksum) AS checksum, coalesce(p_userattr, userattr) AS userattr,
  coalesce(p_attrhash, attrhash) AS attrhash, coalesce(p_changetime, changetime) AS changetime,
  coalesce(p_modifytime, modifytime) AS modifytime, coalesce(p_accesstime, accesstime) AS accesstime,
  coalesce(p_createtime, createtime) AS createtime
FROM p

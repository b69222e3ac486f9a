-- Files inserted or touched by the command log: latest supplied value per column, change time stamped.
WITH t2 AS (
  SELECT DISTINCT ON (seq) *, lower(fileuid) AS k, lower(accountuid) AS acc FROM file_commands
  WHERE regexp_full_match(fileuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AND regexp_full_match(accountuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') ORDER BY seq
),
keys AS (SELECT k, min(seq) AS first_seq, max(seq) AS last_seq FROM t2 GROUP BY k),
p AS (
  SELECT keys.k, keys.first_seq, keys.last_seq,
    (SELECT x.acc FROM t2 x WHERE x.k = keys.k AND x.acc IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_accountuid,
    (SELECT x.isdir FROM t2 x WHERE x.k = keys.k AND x.isdir IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_isdir,
    (SELECT x.islink FROM t2 x WHERE x.k = keys.k AND x.islink IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_islink,
    (SELECT x.filesize FROM t2 x WHERE x.k = keys.k AND x.filesize IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_filesize,
    (SELECT x.checksum FROM t2 x WHERE x.k = keys.k AND x.checksum IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_checksum,
    (SELECT x.userattr FROM t2 x WHERE x.k = keys.k AND x.userattr IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_userattr,
    (SELECT x.modifytime FROM t2 x WHERE x.k = keys.k AND x.modifytime IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_modifytime,
    (SELECT x.accesstime FROM t2 x WHERE x.k = keys.k AND x.accesstime IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_accesstime,
    (SELECT x.createtime FROM t2 x WHERE x.k = keys.k AND x.createtime IS NOT NULL ORDER BY x.seq DESC LIMIT 1) AS p_createtime,
    (SELECT x.request_time FROM t2 x WHERE x.k = keys.k AND x.seq = keys.last_seq) AS last_now
  FROM keys
),
f AS (SELECT * FROM t2 WHERE seq IN (SELECT first_seq FROM keys)),
cat AS (SELECT *, lower(fileuid) AS ck FROM file_catalog),
j AS (
  SELECT p.*, f.acc AS f_acc, f.isdir AS f_isdir, f.islink AS f_islink, f.filesize AS f_filesize, f.checksum AS f_checksum,
         f.userattr AS f_userattr, f.changetime AS f_changetime, f.modifytime AS f_modifytime, f.accesstime AS f_accesstime,
         f.createtime AS f_createtime, f.request_time AS f_now, cat.*
  FROM p JOIN f ON f.k = p.k LEFT JOIN cat ON cat.ck = p.k
),
r AS (
  SELECT coalesce(fileuid, k) AS fileuid,
    coalesce(p_accountuid, CASE WHEN ck IS NOT NULL THEN accountuid ELSE f_acc END) AS accountuid,
    coalesce(p_isdir, CASE WHEN ck IS NOT NULL THEN isdir ELSE coalesce(f_isdir, false) END) AS isdir,
    coalesce(p_islink, CASE WHEN ck IS NOT NULL THEN islink ELSE coalesce(f_islink, false) END) AS islink,
    CASE WHEN ck IS NOT NULL THEN isdeleted ELSE false END AS isdeleted,
    coalesce(p_filesize, CASE WHEN ck IS NOT NULL THEN filesize ELSE coalesce(f_filesize, 0) END) AS filesize,
    coalesce(p_checksum, CASE WHEN ck IS NOT NULL THEN checksum ELSE coalesce(f_checksum, 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') END) AS checksum,
    coalesce(p_userattr, CASE WHEN ck IS NOT NULL THEN userattr ELSE coalesce(f_userattr, '{}') END) AS userattr,
    CASE WHEN ck IS NOT NULL AND p_userattr IS NULL THEN attrhash
         ELSE upper(sha256(coalesce(p_userattr, CASE WHEN ck IS NOT NULL THEN userattr ELSE coalesce(f_userattr, '{}') END))) END AS attrhash,
    CASE WHEN ck IS NULL AND first_seq = last_seq THEN coalesce(f_changetime, f_now) ELSE last_now END AS changetime,
    coalesce(p_modifytime, CASE WHEN ck IS NOT NULL THEN modifytime ELSE f_modifytime END) AS modifytime,
    coalesce(p_accesstime, CASE WHEN ck IS NOT NULL THEN accesstime ELSE f_accesstime END) AS accesstime,
    coalesce(p_createtime, CASE WHEN ck IS NOT NULL THEN createtime ELSE coalesce(f_createtime, f_now) END) AS createtime
  FROM j
)
SELECT * FROM r

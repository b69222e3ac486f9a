-- Bursts of one device over three files or more, with pauses of at most a day.
WITH RECURSIVE
cmds AS (SELECT DISTINCT ON (seq) * FROM file_commands WHERE true ORDER BY seq),
chk AS (SELECT *, len(list_filter([
    CASE WHEN op NOT IN ('create', 'content', 'attributes', 'timestamps', 'delete') OR op IS NULL THEN 'op' END,
    CASE WHEN NOT coalesce(regexp_full_match(fileuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'fileuid' END,
    CASE WHEN NOT coalesce(regexp_full_match(accountuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'accountuid' END,
    CASE WHEN NOT coalesce(regexp_full_match(deviceuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'deviceuid' END,
    CASE WHEN op IN ('content', 'attributes') AND ifmatch IS NOT NULL AND NOT regexp_full_match(ifmatch, '[0-9a-fA-F]{64}') THEN 'ifmatch' END,
    CASE WHEN op IN ('create', 'content') AND checksum IS NOT NULL AND NOT regexp_full_match(checksum, '[0-9a-fA-F]{64}') THEN 'checksum' END,
    CASE WHEN op = 'create' AND attrhash IS NOT NULL AND NOT regexp_full_match(attrhash, '[0-9a-fA-F]{64}') THEN 'attrhash' END,
    CASE WHEN op IN ('create', 'attributes') AND userattr IS NOT NULL AND NOT (CASE WHEN json_valid(userattr) THEN json_type(userattr) IN ('OBJECT', 'ARRAY') ELSE false END AND ltrim(userattr, ' '||chr(9)||chr(10)||chr(13))[1] IN ('{', '[')) THEN 'userattr' END,
    CASE WHEN op IN ('content', 'attributes') AND ifmatch IS NULL THEN 'ifmatch' END,
    CASE WHEN op = 'content' AND checksum IS NULL THEN 'checksum' END,
    CASE WHEN op = 'content' AND filesize IS NULL THEN 'filesize' END,
    CASE WHEN op = 'attributes' AND userattr IS NULL THEN 'userattr' END,
    CASE WHEN op = 'timestamps' AND changetime IS NULL AND modifytime IS NULL AND accesstime IS NULL THEN 'changetime' END
  ], lambda x: x IS NOT NULL)) > 0 AS bad FROM cmds),
valid AS (
  SELECT seq, op, request_time, lower(fileuid) AS k, lower(accountuid) AS cmd_accountuid, lower(deviceuid) AS deviceuid,
    CASE WHEN op IN ('content', 'attributes') THEN ifmatch END AS ifmatch, CASE WHEN op IN ('create') THEN isdir END AS isdir, CASE WHEN op IN ('create') THEN islink END AS islink, CASE WHEN op IN ('create', 'content') THEN filesize END AS filesize, CASE WHEN op IN ('create', 'content') THEN checksum END AS checksum, CASE WHEN op IN ('create', 'attributes') THEN userattr END AS userattr, CASE WHEN op IN ('create') THEN attrhash END AS attrhash, CASE WHEN op IN ('create', 'content', 'attributes', 'timestamps') THEN changetime END AS changetime, CASE WHEN op IN ('create', 'content', 'timestamps') THEN modifytime END AS modifytime, CASE WHEN op IN ('create', 'timestamps') THEN accesstime END AS accesstime, CASE WHEN op IN ('create') THEN createtime END AS createtime,
    row_number() OVER (PARTITION BY lower(fileuid) ORDER BY seq) AS rn
  FROM chk WHERE NOT bad
),
start AS (SELECT lower(fileuid) AS k, true AS ex, accountuid, isdir, islink, isdeleted, filesize, checksum, userattr, attrhash, changetime, modifytime, accesstime, createtime FROM file_catalog),
walk AS (
  SELECT x.k, x.rn, x.seq, x.op, x.request_time, x.deviceuid, x.c_cmd_accountuid AS cmd_accountuid,
    x.c_modifytime IS NOT NULL AS mod_sup, x.c_accesstime IS NOT NULL AS acc_sup, x.status, (x.ex OR (x.status = 201 AND NOT x.ex)) AS ex, CASE WHEN (x.status = 201 AND NOT x.ex) THEN x.c_cmd_accountuid WHEN (x.status = 201 AND x.ex) THEN x.c_cmd_accountuid ELSE x.accountuid END AS accountuid, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_isdir, false) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_isdir, x.isdir) ELSE x.isdir END AS isdir, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_islink, false) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_islink, x.islink) ELSE x.islink END AS islink, CASE WHEN x.status = 201 THEN false WHEN x.status = 200 AND x.op = 'delete' THEN true ELSE x.isdeleted END AS isdeleted, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_filesize, 0) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_filesize, x.filesize) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'content' THEN x.c_filesize ELSE x.filesize END AS filesize, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_checksum, 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_checksum, x.checksum) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'content' THEN x.c_checksum ELSE x.checksum END AS checksum, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_userattr, '{}') WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_userattr, x.userattr) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'attributes' THEN x.c_userattr ELSE x.userattr END AS userattr, CASE WHEN (x.status = 201 AND NOT x.ex) THEN upper(sha256(coalesce(x.c_userattr, '{}'))) WHEN (x.status = 201 AND x.ex) THEN CASE WHEN x.c_userattr IS NOT NULL THEN upper(sha256(x.c_userattr)) ELSE coalesce(x.c_attrhash, x.attrhash) END WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'attributes' THEN upper(sha256(x.c_userattr)) ELSE x.attrhash END AS attrhash, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_changetime, x.request_time) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_changetime, x.changetime) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op IN ('content', 'attributes', 'timestamps') THEN coalesce(x.c_changetime, x.request_time) ELSE x.changetime END AS changetime, CASE WHEN (x.status = 201 AND NOT x.ex) THEN x.c_modifytime WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_modifytime, x.modifytime) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'content' THEN coalesce(x.c_modifytime, x.request_time) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'timestamps' THEN coalesce(x.c_modifytime, x.modifytime) ELSE x.modifytime END AS modifytime, CASE WHEN (x.status = 201 AND NOT x.ex) THEN x.c_accesstime WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_accesstime, x.accesstime) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'timestamps' THEN coalesce(x.c_accesstime, x.accesstime) ELSE x.accesstime END AS accesstime, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_createtime, x.request_time) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_createtime, x.createtime) ELSE x.createtime END AS createtime
  FROM (SELECT c.k, c.rn, c.seq, c.op, c.request_time, c.deviceuid, c.ifmatch AS c_ifmatch, c.isdir AS c_isdir, c.islink AS c_islink, c.filesize AS c_filesize, c.checksum AS c_checksum, c.userattr AS c_userattr, c.attrhash AS c_attrhash, c.changetime AS c_changetime, c.modifytime AS c_modifytime, c.accesstime AS c_accesstime, c.createtime AS c_createtime, c.cmd_accountuid AS c_cmd_accountuid,
      s.ex, s.accountuid, s.isdir, s.islink, s.isdeleted, s.filesize, s.checksum, s.userattr, s.attrhash, s.changetime, s.modifytime, s.accesstime, s.createtime, CASE WHEN c.op = 'create' THEN CASE WHEN (s.ex AND NOT s.isdeleted) THEN 409 ELSE 201 END
              WHEN c.op = 'delete' THEN CASE WHEN (s.ex AND NOT s.isdeleted) THEN 200 ELSE 404 END
              WHEN NOT (s.ex AND NOT s.isdeleted) THEN 404
              WHEN c.op = 'content' THEN CASE WHEN c.ifmatch = s.checksum THEN 200 ELSE 412 END
              WHEN c.op = 'attributes' THEN CASE WHEN c.ifmatch = s.attrhash THEN 200 ELSE 412 END
              ELSE 200 END AS status
    FROM valid c LEFT JOIN (SELECT k, ex, accountuid, isdir, islink, isdeleted, filesize, checksum, userattr, attrhash, changetime, modifytime, accesstime, createtime FROM start) s0 ON s0.k = c.k, LATERAL (SELECT coalesce(s0.ex, false) AS ex, s0.accountuid AS accountuid, s0.isdir AS isdir, s0.islink AS islink, coalesce(s0.isdeleted, false) AS isdeleted, s0.filesize AS filesize, s0.checksum AS checksum, s0.userattr AS userattr, s0.attrhash AS attrhash, s0.changetime AS changetime, s0.modifytime AS modifytime, s0.accesstime AS accesstime, s0.createtime AS createtime) s WHERE c.rn = 1) x
  UNION ALL
  SELECT x.k, x.rn, x.seq, x.op, x.request_time, x.deviceuid, x.c_cmd_accountuid AS cmd_accountuid,
    x.c_modifytime IS NOT NULL AS mod_sup, x.c_accesstime IS NOT NULL AS acc_sup, x.status, (x.ex OR (x.status = 201 AND NOT x.ex)) AS ex, CASE WHEN (x.status = 201 AND NOT x.ex) THEN x.c_cmd_accountuid WHEN (x.status = 201 AND x.ex) THEN x.c_cmd_accountuid ELSE x.accountuid END AS accountuid, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_isdir, false) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_isdir, x.isdir) ELSE x.isdir END AS isdir, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_islink, false) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_islink, x.islink) ELSE x.islink END AS islink, CASE WHEN x.status = 201 THEN false WHEN x.status = 200 AND x.op = 'delete' THEN true ELSE x.isdeleted END AS isdeleted, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_filesize, 0) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_filesize, x.filesize) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'content' THEN x.c_filesize ELSE x.filesize END AS filesize, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_checksum, 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_checksum, x.checksum) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'content' THEN x.c_checksum ELSE x.checksum END AS checksum, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_userattr, '{}') WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_userattr, x.userattr) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'attributes' THEN x.c_userattr ELSE x.userattr END AS userattr, CASE WHEN (x.status = 201 AND NOT x.ex) THEN upper(sha256(coalesce(x.c_userattr, '{}'))) WHEN (x.status = 201 AND x.ex) THEN CASE WHEN x.c_userattr IS NOT NULL THEN upper(sha256(x.c_userattr)) ELSE coalesce(x.c_attrhash, x.attrhash) END WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'attributes' THEN upper(sha256(x.c_userattr)) ELSE x.attrhash END AS attrhash, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_changetime, x.request_time) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_changetime, x.changetime) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op IN ('content', 'attributes', 'timestamps') THEN coalesce(x.c_changetime, x.request_time) ELSE x.changetime END AS changetime, CASE WHEN (x.status = 201 AND NOT x.ex) THEN x.c_modifytime WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_modifytime, x.modifytime) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'content' THEN coalesce(x.c_modifytime, x.request_time) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'timestamps' THEN coalesce(x.c_modifytime, x.modifytime) ELSE x.modifytime END AS modifytime, CASE WHEN (x.status = 201 AND NOT x.ex) THEN x.c_accesstime WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_accesstime, x.accesstime) WHEN (x.status = 200 AND x.op <> 'delete') AND x.op = 'timestamps' THEN coalesce(x.c_accesstime, x.accesstime) ELSE x.accesstime END AS accesstime, CASE WHEN (x.status = 201 AND NOT x.ex) THEN coalesce(x.c_createtime, x.request_time) WHEN (x.status = 201 AND x.ex) THEN coalesce(x.c_createtime, x.createtime) ELSE x.createtime END AS createtime
  FROM (SELECT c.k, c.rn, c.seq, c.op, c.request_time, c.deviceuid, c.ifmatch AS c_ifmatch, c.isdir AS c_isdir, c.islink AS c_islink, c.filesize AS c_filesize, c.checksum AS c_checksum, c.userattr AS c_userattr, c.attrhash AS c_attrhash, c.changetime AS c_changetime, c.modifytime AS c_modifytime, c.accesstime AS c_accesstime, c.createtime AS c_createtime, c.cmd_accountuid AS c_cmd_accountuid,
      s.ex, s.accountuid, s.isdir, s.islink, s.isdeleted, s.filesize, s.checksum, s.userattr, s.attrhash, s.changetime, s.modifytime, s.accesstime, s.createtime, CASE WHEN c.op = 'create' THEN CASE WHEN (s.ex AND NOT s.isdeleted) THEN 409 ELSE 201 END
              WHEN c.op = 'delete' THEN CASE WHEN (s.ex AND NOT s.isdeleted) THEN 200 ELSE 404 END
              WHEN NOT (s.ex AND NOT s.isdeleted) THEN 404
              WHEN c.op = 'content' THEN CASE WHEN c.ifmatch = s.checksum THEN 200 ELSE 412 END
              WHEN c.op = 'attributes' THEN CASE WHEN c.ifmatch = s.attrhash THEN 200 ELSE 412 END
              ELSE 200 END AS status
    FROM walk s JOIN valid c ON c.k = s.k AND c.rn = s.rn + 1) x
),
ids AS (
  SELECT seq, (SELECT max(journalid) FROM change_journal) + row_number() OVER (ORDER BY seq) AS journalid
  FROM walk WHERE status IN (200, 201)
),
acts AS (
  SELECT w.deviceuid, w.request_time, w.k, w.op, i.journalid FROM walk w JOIN ids i ON i.seq = w.seq WHERE w.op IN ('content', 'delete')
),
parted AS (SELECT *, coalesce(request_time - lag(request_time) OVER (PARTITION BY deviceuid ORDER BY request_time) > 86400, true) AS fresh FROM acts),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY deviceuid ORDER BY request_time) AS burst FROM parted)
SELECT deviceuid, min(request_time) AS started, max(request_time) AS ended, count(DISTINCT k) AS files,
  count(DISTINCT k) FILTER (op = 'delete') AS deleted_files, min(journalid) - 1 AS restore_to
FROM numbered GROUP BY deviceuid, burst HAVING count(DISTINCT k) >= 3

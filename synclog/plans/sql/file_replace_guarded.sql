-- Whole-row replace requests applied one at a time per file under the two previous-hash guards.
WITH RECURSIVE
g2 AS (SELECT fileuid, isdeleted, checksum AS filehash, attrhash FROM file_catalog),
cmds AS (
  SELECT seq, request_time, lower(fileuid) AS fileuid, lower(accountuid) AS accountuid, isdir, islink, filesize,
    checksum AS filehash, userattr, changetime, modifytime, accesstime, createtime,
    prevfilehash, prevattrhash,
    coalesce(checksum, 'E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855') AS new_fh,
    upper(sha256(coalesce(userattr, '{}'))) AS new_ah
  FROM replace_requests
  WHERE regexp_full_match(lower(fileuid), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
),
c AS (SELECT *, row_number() OVER (PARTITION BY fileuid ORDER BY seq) AS rn FROM cmds),
walk AS (
  SELECT c.fileuid, c.rn, c.seq, x.status,
    true AS ex, CASE WHEN x.status = 412 THEN coalesce(g.isdeleted, false) ELSE false END AS del,
    CASE WHEN x.status = 412 THEN g.filehash ELSE c.new_fh END AS fh,
    CASE WHEN x.status = 412 THEN g.attrhash ELSE c.new_ah END AS ah
  FROM c LEFT JOIN g2 g ON g.fileuid = c.fileuid,
  LATERAL (SELECT CASE WHEN g.fileuid IS NULL THEN 201
    WHEN (CASE WHEN c.prevfilehash IS NOT NULL THEN coalesce(c.prevfilehash = g.filehash, false) ELSE g.filehash IS NULL OR g.isdeleted END)
     AND (CASE WHEN c.prevattrhash IS NOT NULL THEN coalesce(c.prevattrhash = g.attrhash, false) ELSE g.attrhash IS NULL OR g.isdeleted END)
    THEN 200 ELSE 412 END AS status) x
  WHERE c.rn = 1
  UNION ALL
  SELECT c.fileuid, c.rn, c.seq, x.status, true,
    CASE WHEN x.status = 412 THEN w.del ELSE false END,
    CASE WHEN x.status = 412 THEN w.fh ELSE c.new_fh END,
    CASE WHEN x.status = 412 THEN w.ah ELSE c.new_ah END
  FROM walk w JOIN c ON c.fileuid = w.fileuid AND c.rn = w.rn + 1,
  LATERAL (SELECT CASE
    WHEN (CASE WHEN c.prevfilehash IS NOT NULL THEN coalesce(c.prevfilehash = w.fh, false) ELSE w.fh IS NULL OR w.del END)
     AND (CASE WHEN c.prevattrhash IS NOT NULL THEN coalesce(c.prevattrhash = w.ah, false) ELSE w.ah IS NULL OR w.del END)
    THEN 200 ELSE 412 END AS status) x
)
SELECT c.seq, c.fileuid, CAST(w.status AS INTEGER) AS status,
  CASE WHEN w.status <> 412 THEN c.accountuid END AS accountuid,
  CASE WHEN w.status <> 412 THEN coalesce(c.isdir, false) END AS isdir,
  CASE WHEN w.status <> 412 THEN coalesce(c.islink, false) END AS islink,
  CASE WHEN w.status <> 412 THEN false END AS isdeleted,
  CASE WHEN w.status <> 412 THEN coalesce(c.filesize, 0) END AS filesize,
  CASE WHEN w.status <> 412 THEN c.new_fh END AS filehash,
  CASE WHEN w.status <> 412 THEN coalesce(c.userattr, '{}') END AS userattr,
  CASE WHEN w.status <> 412 THEN c.new_ah END AS attrhash,
  CASE WHEN w.status <> 412 THEN coalesce(c.changetime, c.request_time) END AS changetime,
  CASE WHEN w.status <> 412 THEN c.modifytime END AS modifytime,
  CASE WHEN w.status <> 412 THEN c.accesstime END AS accesstime,
  CASE WHEN w.status <> 412 THEN coalesce(c.createtime, c.request_time) END AS createtime
FROM c JOIN walk w ON w.seq = c.seq
UNION ALL
SELECT seq, lower(fileuid), 422, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM replace_requests
WHERE NOT coalesce(regexp_full_match(lower(fileuid), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)

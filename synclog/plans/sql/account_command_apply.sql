-- The registry after the whole account log, applied one at a time.
WITH RECURSIVE
c AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, request_time, op, coalesce(supplied, []) AS sup,
    accountuid AS c_accountuid, rootfileuid AS c_rootfileuid, email AS c_email, displayname AS c_displayname, password AS c_password, isdeleted AS c_isdeleted, logintime AS c_logintime, changetime AS c_changetime, createtime AS c_createtime
  FROM account_commands WHERE true
),
reg AS (
  SELECT coalesce(map_from_entries(list(struct_pack(k := lower(accountuid), v := struct_pack(accountuid := accountuid, rootfileuid := rootfileuid, email := email, displayname := displayname, password := password, isdeleted := isdeleted, logintime := logintime, changetime := changetime, createtime := createtime)))), MAP {}) AS acc,
         coalesce(map_from_entries(list(struct_pack(k := email, v := lower(accountuid))) FILTER (WHERE email IS NOT NULL)), MAP {}) AS own
  FROM account_registry
),
walk AS (
  SELECT 0 AS i, acc, own, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS INTEGER) AS status, CAST(NULL AS BOOLEAN) AS changed FROM reg
  UNION ALL
  SELECT y.i, y.acc2, y.own2, y.seq, y.status, y.changed FROM (
    SELECT x.i,
      x.seq,
      CASE WHEN NOT x.uid_ok THEN 422
           WHEN x.op NOT IN ('insert', 'update', 'upsert') THEN 422
           WHEN x.op = 'update' AND NOT x.any_sup THEN 422
           WHEN (x.op = 'insert' OR (x.cur IS NULL AND x.op = 'upsert')) AND NOT x.ins_ok THEN 422
           WHEN x.cur IS NOT NULL AND x.op = 'insert' THEN 200
           WHEN x.cur IS NULL AND x.op = 'update' THEN 200
           WHEN list_contains(x.sup, 'email') AND x.holder IS NOT NULL AND x.holder <> x.k THEN 409
           WHEN struct_extract(x.nrow, 'rootfileuid') IS NULL OR struct_extract(x.nrow, 'email') IS NULL OR struct_extract(x.nrow, 'displayname') IS NULL OR struct_extract(x.nrow, 'password') IS NULL OR struct_extract(x.nrow, 'isdeleted') IS NULL OR struct_extract(x.nrow, 'createtime') IS NULL THEN 409
           ELSE 200 END AS status,
      status = 200 AND NOT (x.cur IS NOT NULL AND x.op = 'insert') AND NOT (x.cur IS NULL AND x.op = 'update') AS applied,
      applied AND (x.cur IS NULL OR x.cur IS DISTINCT FROM x.nrow) AS changed,
      CASE WHEN applied THEN map_concat(x.acc, MAP {x.k: x.nrow}) ELSE x.acc END AS acc2,
      CASE WHEN applied THEN map_concat(
             CASE WHEN x.cur IS NOT NULL AND struct_extract(x.cur, 'email') IS DISTINCT FROM struct_extract(x.nrow, 'email') AND x.own[struct_extract(x.cur, 'email')] = x.k
                  THEN map_from_entries(list_filter(map_entries(x.own), lambda e: e.key <> struct_extract(x.cur, 'email'))) ELSE x.own END,
             MAP {struct_extract(x.nrow, 'email'): x.k})
           ELSE x.own END AS own2
    FROM (
      SELECT c.*, w.acc, w.own,
        coalesce(regexp_full_match(c.c_accountuid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS uid_ok,
        lower(c.c_accountuid) AS k,
        CASE WHEN uid_ok THEN w.acc[k] END AS cur,
        len(list_filter(c.sup, lambda s: s IN ('rootfileuid', 'email', 'displayname', 'password', 'isdeleted', 'logintime', 'changetime', 'createtime'))) > 0 AS any_sup,
        list_contains(c.sup, 'rootfileuid') AND list_contains(c.sup, 'email') AND list_contains(c.sup, 'displayname')
          AND list_contains(c.sup, 'password') AS ins_ok,
        struct_pack(accountuid := CASE WHEN cur IS NULL THEN k ELSE struct_extract(cur, 'accountuid') END, rootfileuid := CASE WHEN list_contains(sup, 'rootfileuid') THEN c_rootfileuid WHEN cur IS NULL THEN NULL ELSE struct_extract(cur, 'rootfileuid') END, email := CASE WHEN list_contains(sup, 'email') THEN c_email WHEN cur IS NULL THEN NULL ELSE struct_extract(cur, 'email') END, displayname := CASE WHEN list_contains(sup, 'displayname') THEN c_displayname WHEN cur IS NULL THEN NULL ELSE struct_extract(cur, 'displayname') END, password := CASE WHEN list_contains(sup, 'password') THEN c_password WHEN cur IS NULL THEN NULL ELSE struct_extract(cur, 'password') END, isdeleted := CASE WHEN list_contains(sup, 'isdeleted') THEN c_isdeleted WHEN cur IS NULL THEN false ELSE struct_extract(cur, 'isdeleted') END, logintime := CASE WHEN list_contains(sup, 'logintime') THEN c_logintime WHEN cur IS NULL THEN NULL ELSE struct_extract(cur, 'logintime') END, changetime := CASE WHEN list_contains(sup, 'changetime') THEN c_changetime WHEN cur IS NULL THEN NULL ELSE struct_extract(cur, 'changetime') END, createtime := CASE WHEN list_contains(sup, 'createtime') THEN c_createtime WHEN cur IS NULL THEN request_time ELSE struct_extract(cur, 'createtime') END) AS nrow,
        CASE WHEN struct_extract(nrow, 'email') IS NOT NULL THEN w.own[struct_extract(nrow, 'email')] END AS holder
      FROM walk w JOIN c ON c.i = w.i + 1
    ) x
  ) y
)
SELECT e.value.accountuid AS accountuid, e.value.rootfileuid AS rootfileuid, e.value.email AS email, e.value.displayname AS displayname, e.value.password AS password, e.value.isdeleted AS isdeleted, e.value.logintime AS logintime, e.value.changetime AS changetime, e.value.createtime AS createtime
FROM (SELECT unnest(map_entries(acc)) AS e FROM walk WHERE i = (SELECT max(i) FROM walk))

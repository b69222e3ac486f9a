-- File-route requests decoded and typed, with the fields that fail their type.
WITH r AS (
  SELECT seq, received_at, route, body, ifmatch,
    lower(trim(split_part(coalesce(content_type, ''), ';', 1))) AS ctype,
    CASE WHEN route = 'PUT /files/create' THEN 'create' WHEN route = 'PUT /files/content' THEN 'content'
         WHEN route = 'PUT /files/attributes' THEN 'attributes' WHEN route = 'PUT /files/timestamps' THEN 'timestamps'
         WHEN route = 'DELETE /files' THEN 'delete' WHEN route = 'PUT /accounts/insert' THEN 'account_insert'
         WHEN starts_with(route, 'PUT /accounts/update/') THEN 'account_update' WHEN route = 'PUT /content' THEN 'content_put'
         WHEN regexp_full_match(route, 'POST /journal/latest/[^/]*') THEN 'latest'
         WHEN regexp_full_match(route, 'POST /journal/[^/]*') THEN 'tail' END AS op,
    CASE WHEN starts_with(route, 'PUT /accounts/update/') THEN substr(route, 22)
         WHEN regexp_full_match(route, 'POST /journal/latest/[^/]*') THEN substr(route, 22)
         WHEN regexp_full_match(route, 'POST /journal/[^/]*') THEN substr(route, 15) END AS path_arg
  FROM raw_requests
),
j AS (
  SELECT seq,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND ltrim(body, ' '||chr(9)||chr(10)||chr(13))[1] = '{'
         THEN list_transform(list_distinct(json_keys(body)), lambda k: struct_pack(k := k,
              v := CASE WHEN json_type(body, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(body, '$."' || k || '"')
                        ELSE CAST(json_extract(body, '$."' || k || '"') AS VARCHAR) END)) END AS pairs
  FROM r WHERE ctype = 'application/json'
),
fp AS (
  SELECT seq, list_filter(string_split(body, '&'), lambda p: p <> '') AS pieces FROM r
  WHERE ctype = 'application/x-www-form-urlencoded'
),
fd AS (
  SELECT seq, pieces, list_transform(pieces, lambda p: struct_pack(
      k := CASE WHEN regexp_matches(split_part(p, '=', 1), '%([^0-9a-fA-F]|.[^0-9a-fA-F]|.?$)') THEN NULL
                ELSE try(url_decode(replace(split_part(p, '=', 1), '+', ' '))) END,
      v := CASE WHEN strpos(p, '=') = 0 THEN ''
                WHEN regexp_matches(substr(p, strpos(p, '=') + 1), '%([^0-9a-fA-F]|.[^0-9a-fA-F]|.?$)') THEN NULL
                ELSE try(url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' '))) END)) AS raw_pairs
  FROM fp
),
f AS (
  SELECT seq, CASE WHEN len(list_filter(raw_pairs, lambda x: x.k IS NULL OR x.v IS NULL)) = 0 THEN
    list_transform(list_distinct(list_transform(raw_pairs, lambda x: x.k)), lambda key: struct_pack(k := key,
      v := CASE WHEN len(list_filter(raw_pairs, lambda x: x.k = key)) = 1 THEN list_filter(raw_pairs, lambda x: x.k = key)[1].v
                ELSE CAST(to_json(list_transform(list_filter(raw_pairs, lambda x: x.k = key), lambda x: x.v)) AS VARCHAR) END)) END AS pairs
  FROM fd
),
d AS (
  SELECT r.*, coalesce(j.pairs, f.pairs) AS pairs,
    CASE WHEN r.op IN ('create', 'content', 'attributes', 'timestamps', 'delete') THEN ['fileuid', 'accountuid', 'deviceuid', 'isdir', 'islink', 'filesize', 'checksum', 'userattr', 'attrhash', 'changetime', 'modifytime', 'accesstime', 'createtime']
         WHEN r.op IN ('account_insert', 'account_update') THEN ['accountuid', 'rootfileuid', 'email', 'displayname', 'password', 'isdeleted', 'logintime', 'changetime', 'createtime']
         WHEN r.op = 'content_put' THEN ['name', 'size']
         WHEN r.op IN ('tail', 'latest') THEN ['deviceuid', 'accountuid', 'fileuid'] ELSE [] END AS accepted
  FROM r LEFT JOIN j ON j.seq = r.seq LEFT JOIN f ON f.seq = r.seq
),
decoded AS (
  SELECT seq, received_at, op, path_arg, ifmatch,
    CAST(CASE WHEN pairs IS NULL THEN 400 END AS INTEGER) AS status,
    CASE WHEN pairs IS NULL THEN MAP {} ELSE map_from_entries(list_filter(pairs, lambda p: list_contains(accepted, p.k))) END AS fields,
    CASE WHEN pairs IS NULL THEN [] ELSE list_sort(list_transform(list_filter(pairs, lambda p: NOT list_contains(accepted, p.k)), lambda p: p.k)) END AS dropped
  FROM d
)
, typed AS (
  SELECT seq, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS request_time, op,
    fields['fileuid'] AS fileuid,
    fields['accountuid'] AS accountuid,
    fields['deviceuid'] AS deviceuid,
    ifmatch,
    CASE WHEN fields['isdir'] = 'true' THEN true WHEN fields['isdir'] = 'false' THEN false END AS isdir,
    CASE WHEN fields['islink'] = 'true' THEN true WHEN fields['islink'] = 'false' THEN false END AS islink,
    CASE WHEN regexp_full_match(fields['filesize'], '-?[0-9]+') THEN TRY_CAST(fields['filesize'] AS BIGINT) END AS filesize,
    fields['checksum'] AS checksum,
    fields['userattr'] AS userattr,
    fields['attrhash'] AS attrhash,
    CASE WHEN regexp_full_match(fields['changetime'], '-?[0-9]+') THEN TRY_CAST(fields['changetime'] AS BIGINT) END AS changetime,
    CASE WHEN regexp_full_match(fields['modifytime'], '-?[0-9]+') THEN TRY_CAST(fields['modifytime'] AS BIGINT) END AS modifytime,
    CASE WHEN regexp_full_match(fields['accesstime'], '-?[0-9]+') THEN TRY_CAST(fields['accesstime'] AS BIGINT) END AS accesstime,
    CASE WHEN regexp_full_match(fields['createtime'], '-?[0-9]+') THEN TRY_CAST(fields['createtime'] AS BIGINT) END AS createtime,
    list_sort(list_filter([CASE WHEN fields['isdir'] IS NOT NULL AND fields['isdir'] NOT IN ('true', 'false') THEN 'isdir' END, CASE WHEN fields['islink'] IS NOT NULL AND fields['islink'] NOT IN ('true', 'false') THEN 'islink' END, CASE WHEN fields['filesize'] IS NOT NULL AND CASE WHEN regexp_full_match(fields['filesize'], '-?[0-9]+') THEN TRY_CAST(fields['filesize'] AS BIGINT) END IS NULL THEN 'filesize' END, CASE WHEN fields['changetime'] IS NOT NULL AND CASE WHEN regexp_full_match(fields['changetime'], '-?[0-9]+') THEN TRY_CAST(fields['changetime'] AS BIGINT) END IS NULL THEN 'changetime' END, CASE WHEN fields['modifytime'] IS NOT NULL AND CASE WHEN regexp_full_match(fields['modifytime'], '-?[0-9]+') THEN TRY_CAST(fields['modifytime'] AS BIGINT) END IS NULL THEN 'modifytime' END, CASE WHEN fields['accesstime'] IS NOT NULL AND CASE WHEN regexp_full_match(fields['accesstime'], '-?[0-9]+') THEN TRY_CAST(fields['accesstime'] AS BIGINT) END IS NULL THEN 'accesstime' END, CASE WHEN fields['createtime'] IS NOT NULL AND CASE WHEN regexp_full_match(fields['createtime'], '-?[0-9]+') THEN TRY_CAST(fields['createtime'] AS BIGINT) END IS NULL THEN 'createtime' END, CASE WHEN status = 400 THEN 'body' END], lambda x: x IS NOT NULL)) AS errors
  FROM decoded WHERE op IN ('create', 'content', 'attributes', 'timestamps', 'delete')
)
SELECT seq, request_time, op, fileuid, accountuid, deviceuid, ifmatch, isdir, islink, filesize, checksum, userattr, attrhash, changetime, modifytime, accesstime, createtime,
  CAST(CASE WHEN list_contains(errors, 'body') THEN 400 WHEN len(errors) > 0 THEN 422 END AS INTEGER) AS status, errors
FROM typed

-- Every failing field of every distinct command, by the operation's rules.
WITH c AS (SELECT DISTINCT ON (seq) * FROM file_commands ORDER BY seq),
e AS (
  SELECT seq, op, list_sort(list_filter([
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
  ], lambda x: x IS NOT NULL)) AS errors
  FROM c
)
SELECT seq, op, CAST(CASE WHEN len(errors) > 0 THEN 422 END AS INTEGER) AS status, list_sort(list_distinct(errors)) AS errors FROM e

-- Catalog rows breaking the catalog's own rules, with the failed checks.
WITH p AS (
  SELECT fileuid, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(fileuid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) THEN 'fileuid' END,
    CASE WHEN NOT coalesce(regexp_full_match(accountuid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) THEN 'accountuid' END,
    CASE WHEN NOT coalesce(regexp_full_match(checksum, '[0-9a-fA-F]{64}'), false) THEN 'checksum' END,
    CASE WHEN NOT coalesce((CASE WHEN json_valid(userattr) THEN json_type(userattr) IN ('OBJECT', 'ARRAY') ELSE false END AND ltrim(userattr, ' '||chr(9)||chr(10)||chr(13))[1] IN ('{', '[')), false) THEN 'userattr' END,
    CASE WHEN NOT coalesce(attrhash = upper(sha256(userattr)), false) THEN 'attrhash' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM file_catalog
)
SELECT fileuid, problems FROM p WHERE len(problems) > 0

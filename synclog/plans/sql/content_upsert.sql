-- Status of each put, and the row it leaves.
SELECT seq,
  CAST(CASE WHEN name IS NOT NULL AND name <> '' AND size IS NOT NULL THEN 200 ELSE 422 END AS INTEGER) AS status,
  CASE WHEN name IS NOT NULL AND name <> '' AND size IS NOT NULL THEN name END AS name,
  CASE WHEN name IS NOT NULL AND name <> '' AND size IS NOT NULL THEN size END AS size,
  CASE WHEN name IS NOT NULL AND name <> '' AND size IS NOT NULL THEN request_time END AS createtime
FROM content_commands WHERE op = 'put'

-- Every name of the content log looked up in the registry.
WITH k AS (SELECT DISTINCT name FROM content_commands WHERE name IS NOT NULL)
SELECT k.name, CAST(CASE WHEN r.name IS NULL THEN 404 ELSE 200 END AS INTEGER) AS status, r.size, r.createtime
FROM k LEFT JOIN content_registry r ON r.name = k.name

-- Registry after the content log: each name's latest valid command decides.
WITH v AS (
  SELECT * FROM content_commands
  WHERE (op = 'put' AND name IS NOT NULL AND name <> '' AND size IS NOT NULL)
     OR (op = 'delete' AND name IS NOT NULL)
),
last AS (SELECT DISTINCT ON (name) * FROM v ORDER BY name, seq DESC)
SELECT name, size, createtime FROM content_registry WHERE name NOT IN (SELECT name FROM last)
UNION ALL
SELECT name, size, request_time FROM last WHERE op = 'put'

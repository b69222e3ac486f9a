-- Status of each delete, and whether the name was registered just before it.
WITH d AS (SELECT * FROM content_commands WHERE op = 'delete'),
first AS (SELECT name, min(seq) AS first_seq FROM d WHERE name IS NOT NULL GROUP BY name)
SELECT d.seq,
  CAST(CASE WHEN d.name IS NULL THEN 422 ELSE 200 END AS INTEGER) AS status,
  CASE WHEN d.name IS NULL THEN NULL
       ELSE d.seq = f.first_seq AND d.name IN (SELECT name FROM content_registry) END AS existed
FROM d LEFT JOIN first f ON f.name = d.name

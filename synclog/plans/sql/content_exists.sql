-- Which names of the content log are registered, and whether any is.
WITH p AS (SELECT DISTINCT name FROM content_commands WHERE name IS NOT NULL),
f AS (SELECT name, name IN (SELECT name FROM content_registry) AS registered FROM p)
SELECT name, registered, (SELECT coalesce(bool_or(registered), false) FROM f) AS any_registered FROM f

-- Objects left after deleting the names of the content log's delete commands.
SELECT name, CAST(octet_length(data) AS BIGINT) AS size FROM blob_objects
WHERE name NOT IN (SELECT name FROM content_commands WHERE op = 'delete' AND name IS NOT NULL)

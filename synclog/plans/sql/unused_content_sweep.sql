-- Stored or registered names that no file refers to and that are older than the cutoff.
WITH names AS (SELECT name FROM content_registry UNION SELECT name FROM blob_objects)
SELECT n.name, c.name IS NOT NULL AS registered, b.name IS NOT NULL AS stored,
  coalesce(octet_length(b.data), 0) AS bytes_freed
FROM names n LEFT JOIN content_registry c ON c.name = n.name LEFT JOIN blob_objects b ON b.name = n.name
WHERE NOT EXISTS (SELECT 1 FROM file_catalog f WHERE f.checksum = n.name)
  AND (c.name IS NULL OR c.createtime < 1775001600)
  AND NOT EXISTS (SELECT 1 FROM upload_events u WHERE u.name = n.name AND u.event_time >= 1775001600)

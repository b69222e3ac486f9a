-- The metadata side table after upserting every metadata write.
WITH cmds AS (SELECT seq, request_time, lower(fileuid) AS fileuid, userdefinedattr, tags, supplied FROM tree_commands WHERE op = 'metadata'),
touched AS (
  SELECT k.fileuid,
    (SELECT c.request_time FROM cmds c WHERE c.fileuid = k.fileuid ORDER BY seq DESC LIMIT 1) AS ts,
    EXISTS (SELECT 1 FROM cmds c WHERE c.fileuid = k.fileuid AND list_contains(c.supplied, 'userdefinedattr')) AS s_u,
    (SELECT c.userdefinedattr FROM cmds c WHERE c.fileuid = k.fileuid AND list_contains(c.supplied, 'userdefinedattr') ORDER BY seq DESC LIMIT 1) AS p_u,
    EXISTS (SELECT 1 FROM cmds c WHERE c.fileuid = k.fileuid AND list_contains(c.supplied, 'tags')) AS s_t,
    (SELECT c.tags FROM cmds c WHERE c.fileuid = k.fileuid AND list_contains(c.supplied, 'tags') ORDER BY seq DESC LIMIT 1) AS p_t
  FROM (SELECT DISTINCT fileuid FROM cmds WHERE fileuid IS NOT NULL) k
)
SELECT m.* FROM file_metadata m WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.fileuid = m.fileuid)
UNION ALL
SELECT t.fileuid, CASE WHEN s_u THEN p_u ELSE m.userdefinedattr END, CASE WHEN s_t THEN p_t ELSE m.tags END, t.ts, t.ts
FROM touched t LEFT JOIN file_metadata m ON m.fileuid = t.fileuid

-- Tree rows whose attributes or tags were overwritten by accepted metadata writes (latest supplier wins).
WITH cmds AS (SELECT seq, request_time, lower(fileuid) AS fileuid, userdefinedattr, tags, supplied FROM tree_commands WHERE op = 'metadata'),
ok AS (SELECT * FROM cmds WHERE (list_contains(supplied, 'userdefinedattr') OR list_contains(supplied, 'tags')) AND fileuid IN (SELECT fileuid FROM tree_files))
SELECT t.fileuid,
  CASE WHEN EXISTS (SELECT 1 FROM ok WHERE ok.fileuid = t.fileuid AND list_contains(ok.supplied, 'userdefinedattr'))
       THEN (SELECT ok.userdefinedattr FROM ok WHERE ok.fileuid = t.fileuid AND list_contains(ok.supplied, 'userdefinedattr') ORDER BY seq DESC LIMIT 1)
       ELSE t.userdefinedattr END AS userdefinedattr,
  CASE WHEN EXISTS (SELECT 1 FROM ok WHERE ok.fileuid = t.fileuid AND list_contains(ok.supplied, 'tags'))
       THEN (SELECT ok.tags FROM ok WHERE ok.fileuid = t.fileuid AND list_contains(ok.supplied, 'tags') ORDER BY seq DESC LIMIT 1)
       ELSE t.tags END AS tags
FROM tree_files t WHERE t.fileuid IN (SELECT fileuid FROM ok)

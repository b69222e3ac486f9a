-- Attributes of the first account's files in its first directory.
WITH mine AS (SELECT * FROM tree_files WHERE accountuid = (SELECT min(accountuid) FROM tree_files))
SELECT fileuid, userdefinedattr FROM mine WHERE parentuid = (SELECT min(parentuid) FROM mine)

-- Tags of every file of the account with the smallest id.
SELECT fileuid, tags FROM tree_files WHERE accountuid = (SELECT min(accountuid) FROM tree_files)

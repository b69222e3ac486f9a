-- Inserts kept when no row or earlier insert has the same name, parent and owner, nulls equal.
WITH ins AS (
  SELECT seq, filename, lower(parentuid) AS parentuid, lower(accountuid) AS accountuid, isdirectory, issymboliclink
  FROM tree_commands WHERE op = 'insert'
), first AS (SELECT DISTINCT ON (filename, parentuid, accountuid) * FROM ins ORDER BY filename, parentuid, accountuid, seq)
SELECT * FROM first f
WHERE NOT EXISTS (SELECT 1 FROM tree_files t WHERE t.filename IS NOT DISTINCT FROM f.filename
  AND t.parentuid IS NOT DISTINCT FROM f.parentuid AND t.accountuid IS NOT DISTINCT FROM f.accountuid)

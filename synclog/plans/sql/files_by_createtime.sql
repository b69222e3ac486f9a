-- Every catalog row with its position by createtime, then fileuid.
SELECT *, row_number() OVER (ORDER BY createtime, fileuid) AS rank FROM file_catalog

-- Every account id of the account log looked up in the registry, without passwords.
WITH k AS (SELECT DISTINCT lower(accountuid) AS key_text FROM account_commands WHERE accountuid IS NOT NULL)
SELECT k.key_text,
  CAST(CASE WHEN NOT regexp_full_match(k.key_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 422 WHEN r.accountuid IS NULL THEN 404 ELSE 200 END AS INTEGER) AS status,
  r.accountuid, r.rootfileuid, r.email, r.displayname, r.isdeleted, r.logintime, r.createtime
FROM k LEFT JOIN account_registry r ON lower(r.accountuid) = k.key_text AND regexp_full_match(k.key_text, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')

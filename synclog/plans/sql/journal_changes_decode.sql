-- Typed columns from each journal delta; times as JSON integers or quoted digit strings.
WITH p AS (
  SELECT journalid, changetime,
         CASE WHEN json_valid(changes) AND json_type(changes) = 'OBJECT' THEN changes END AS c
  FROM change_journal
)
SELECT journalid,
  CASE WHEN json_type(c, '$.checksum') = 'VARCHAR' THEN c ->> '$.checksum' END AS checksum,
  CASE WHEN json_type(c, '$.attrhash') = 'VARCHAR' THEN c ->> '$.attrhash' END AS attrhash,
  CASE WHEN json_type(c, '$.isdeleted') = 'BOOLEAN' THEN CAST(c ->> '$.isdeleted' AS BOOLEAN) END AS isdeleted,
  CASE WHEN json_type(c, '$.changetime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(c ->> '$.changetime' AS BIGINT)
       WHEN json_type(c, '$.changetime') = 'VARCHAR' AND regexp_full_match(c ->> '$.changetime', '[0-9]+') THEN TRY_CAST(c ->> '$.changetime' AS BIGINT) END AS delta_changetime,
  CASE WHEN json_type(c, '$.modifytime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(c ->> '$.modifytime' AS BIGINT)
       WHEN json_type(c, '$.modifytime') = 'VARCHAR' AND regexp_full_match(c ->> '$.modifytime', '[0-9]+') THEN TRY_CAST(c ->> '$.modifytime' AS BIGINT) END AS modifytime,
  CASE WHEN json_type(c, '$.accesstime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(c ->> '$.accesstime' AS BIGINT)
       WHEN json_type(c, '$.accesstime') = 'VARCHAR' AND regexp_full_match(c ->> '$.accesstime', '[0-9]+') THEN TRY_CAST(c ->> '$.accesstime' AS BIGINT) END AS accesstime,
  CASE WHEN json_type(c, '$.createtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(c ->> '$.createtime' AS BIGINT)
       WHEN json_type(c, '$.createtime') = 'VARCHAR' AND regexp_full_match(c ->> '$.createtime', '[0-9]+') THEN TRY_CAST(c ->> '$.createtime' AS BIGINT) END AS createtime,
  changetime AS entry_changetime
FROM p

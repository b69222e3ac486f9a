-- Every object cut into three parts of ceil(L/3) bytes, with MD5 ETags.
WITH o AS (SELECT name, data, octet_length(data) AS l, CAST(ceil(octet_length(data) / 3.0) AS BIGINT) AS s FROM blob_objects),
p AS (
  SELECT name, CAST(i AS INTEGER) AS part,
    CASE WHEN least(i * s, l) - (i - 1) * s > 0 THEN unhex(substring(hex(data), CAST(2 * (i - 1) * s + 1 AS BIGINT), CAST(2 * (least(i * s, l) - (i - 1) * s) AS BIGINT))) ELSE ''::BLOB END AS data
  FROM o, range(1, 4) r(i)
)
SELECT name, part, data, CAST(octet_length(data) AS BIGINT) AS size, md5(data) AS etag FROM p

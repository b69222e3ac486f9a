-- Registry rows written by accepted uploads: size, time of the winning complete, and whether the name is the content hash.
WITH parts AS (SELECT DISTINCT ON (uploadid, part, etag) uploadid, part, etag, data FROM upload_parts),
ent AS (
  SELECT seq, uploadid, m.part AS part, m.etag AS etag
  FROM (SELECT seq, uploadid, unnest(manifest) AS m FROM upload_events WHERE action = 'complete')
),
tops AS (SELECT seq, max(part) AS top FROM ent GROUP BY seq),
chk AS (
  SELECT e.seq, count(x.part) AS n, count(DISTINCT x.part) AS nd,
    sum(CASE WHEN x.part IS NOT NULL AND p.data IS NULL THEN 1 ELSE 0 END) AS missing,
    sum(CASE WHEN x.part < t.top AND octet_length(p.data) < 256 THEN 1 ELSE 0 END) AS small
  FROM upload_events e
  LEFT JOIN ent x ON x.seq = e.seq
  LEFT JOIN parts p ON p.uploadid = x.uploadid AND p.part = x.part AND p.etag = x.etag
  LEFT JOIN tops t ON t.seq = e.seq
  WHERE e.action = 'complete'
  GROUP BY e.seq
),
ev AS (
  SELECT e.*, coalesce(c.n > 0 AND c.n = c.nd AND c.missing = 0 AND c.small = 0, false) AS manifest_ok
  FROM upload_events e LEFT JOIN chk c ON c.seq = e.seq
),
eff AS (
  SELECT *, CASE WHEN action = 'start' AND coalesce(numparts >= 2, false) THEN true
                 WHEN action = 'abort' OR (action = 'complete' AND manifest_ok) THEN false END AS effect
  FROM ev
),
st AS (
  SELECT *, coalesce(last_value(effect IGNORE NULLS) OVER (PARTITION BY uploadid ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS open_before
  FROM eff
),
replay AS (
  SELECT *, CAST(CASE WHEN action = 'start' THEN CASE WHEN coalesce(numparts >= 2, false) THEN 200 ELSE 422 END
                      WHEN NOT open_before THEN 404
                      WHEN action = 'abort' THEN 200
                      WHEN action = 'complete' THEN CASE WHEN manifest_ok THEN 200 ELSE 400 END END AS INTEGER) AS status
  FROM st
),
objects AS (
  SELECT r.seq, unhex(string_agg(hex(p.data), '' ORDER BY x.part)) AS data
  FROM replay r JOIN ent x ON x.seq = r.seq
  JOIN parts p ON p.uploadid = x.uploadid AND p.part = x.part AND p.etag = x.etag
  WHERE r.action = 'complete' AND r.status = 200
  GROUP BY r.seq
)
SELECT DISTINCT ON (r.name) r.name, CAST(octet_length(o.data) AS BIGINT) AS size, r.event_time AS createtime,
  r.name = upper(sha256(o.data)) AS verified
FROM replay r JOIN objects o ON o.seq = r.seq ORDER BY r.name, r.seq DESC

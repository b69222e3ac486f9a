-- Registry rows created at or before 2026-04-01 00:00:00 UTC.
SELECT name, size, createtime FROM content_registry WHERE NOT coalesce(createtime > 1775001600, false)

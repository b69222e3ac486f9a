-- Every stored object's bytes held against its name, its registered size and its files.
SELECT b.name, octet_length(b.data) AS size, upper(sha256(b.data)) AS sha256,
  CASE WHEN regexp_full_match(b.name, '[0-9a-fA-F]{64}') THEN upper(b.name) = upper(sha256(b.data)) END AS intact,
  (SELECT max(c.size) FROM content_registry c WHERE c.name = b.name) AS registered_size,
  (SELECT count(*) FROM file_catalog f WHERE NOT f.isdeleted AND f.checksum = b.name) AS files,
  (SELECT count(*) FROM file_catalog f JOIN blob_objects o ON o.name = f.checksum
   WHERE NOT f.isdeleted AND f.checksum = b.name AND f.filesize <> octet_length(o.data)) AS wrong_size_files
FROM blob_objects b

-- Every stored object with its byte size.
SELECT name, CAST(octet_length(data) AS BIGINT) AS size, data FROM blob_objects

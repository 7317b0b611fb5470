-- The content of each requested key.
SELECT DISTINCT object_key, content IS NOT NULL AS found, octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM key_requests
LEFT JOIN bucket_objects USING (object_key)
WHERE object_key IS NOT NULL

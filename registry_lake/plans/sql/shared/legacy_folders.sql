-- The top-level folders that are not reserved.
SELECT split_part(object_key, '/', 1) AS partida, count(*) AS objects,
       sum(size_bytes)::BIGINT AS total_bytes
FROM bucket_objects
WHERE contains(object_key, '/')
  AND partida NOT IN ('runs', 'curated', 'documents', 'linked', 'primary', 'athena-results')
GROUP BY partida

-- The ids in the file names of the current PDFs.
SELECT DISTINCT regexp_extract(object_key, '/partida_([^/]*)\.pdf$', 1) AS partida
FROM bucket_objects
WHERE starts_with(object_key, 'documents/partida_')
  AND regexp_matches(object_key, '/partida_[^/]*\.pdf$')

-- The objects at some id's exact document key.
SELECT regexp_extract(object_key, '(?s)^documents/partida_(.*)\.pdf$', 1) AS partida, *
FROM bucket_objects
WHERE regexp_matches(object_key, '(?s)^documents/partida_.*\.pdf$')

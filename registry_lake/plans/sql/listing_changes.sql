-- The keys that differ between the two listings.
SELECT object_key,
       CASE
           WHEN old.object_key IS NULL THEN 'added'
           WHEN new.object_key IS NULL THEN 'removed'
           ELSE 'modified'
       END AS change_type,
       old.size_bytes AS old_bytes, new.size_bytes AS new_bytes,
       CASE WHEN new.object_key IN (
           partida || '/metadata.json', partida || '/partida_' || partida || '.pdf'
       ) THEN partida END AS remigrate_id
FROM earlier_listing AS old
FULL JOIN bucket_objects AS new USING (object_key)
LEFT JOIN legacy_folders ON partida = split_part(new.object_key, '/', 1)
WHERE old.size_bytes IS DISTINCT FROM new.size_bytes
   OR old.last_modified IS DISTINCT FROM new.last_modified

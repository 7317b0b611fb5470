-- Every raw record: one per save, and one per legacy folder, where save_seq is null.
SELECT DISTINCT 'save ' || save_seq AS text_id, partida, save_seq, saved_at, logged_at,
       payload IS NOT NULL AS present, payload AS text
FROM record_saves
UNION ALL
SELECT 'folder ' || partida, partida, NULL, NULL, NULL, content IS NOT NULL, try(decode(content))
FROM legacy_folders
LEFT JOIN bucket_objects ON object_key = partida || '/metadata.json'

-- Every legacy folder goes, or none does.
SELECT partida, in_table, in_documents AS has_document, objects, total_bytes,
       if(bool_and(in_table AND in_documents) OVER (), objects, 0) AS deleted,
       objects - deleted AS remaining
FROM legacy_folders
JOIN presence USING (partida)

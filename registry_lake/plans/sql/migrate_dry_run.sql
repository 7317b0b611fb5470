-- The totals of a dry run, and its first three ids.
SELECT count(*) AS ids_found, count(text) AS records_ok, ids_found - records_ok AS metadata_failed,
       records_ok AS rows_written, coalesce(sum(len(asientos)), 0)::BIGINT AS entries_written,
       0::BIGINT AS pdfs_copied, metadata_failed AS total_failures,
       coalesce(array_to_string(min(partida, 3) FILTER (text IS NOT NULL), ','), '') AS preview_ids
FROM legacy_folders
LEFT JOIN valid_legacy USING (partida)

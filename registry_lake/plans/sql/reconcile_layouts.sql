-- The two checks of a migration.
SELECT check_name, count(*) FILTER (in_legacy) AS legacy_count,
       count(*) FILTER (present) AS present_count,
       count(*) FILTER (in_legacy AND NOT present) AS missing_count, missing_count = 0 AS passed,
       coalesce(array_to_string(min(partida, 5) FILTER (in_legacy AND NOT present), ','), '')
           AS sample_ids
FROM (VALUES ('table'), ('documents')) AS checks (check_name)
LEFT JOIN (
    SELECT 'table' AS check_name, partida, in_legacy, in_table AS present FROM presence
    UNION ALL
    SELECT 'documents', partida, in_legacy, in_documents FROM presence
) USING (check_name)
GROUP BY check_name

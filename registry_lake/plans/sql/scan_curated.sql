-- What the written table holds, and what a missing one reads as.
SELECT *, (SELECT string_agg(column_name, ',') FROM (DESCRIBE partidas)) AS column_names
FROM (
    SELECT 'present' AS table_state, count(*) AS row_count,
           count(DISTINCT partida_registral) AS distinct_ids,
           coalesce(sum(len(asientos)), 0)::BIGINT AS entries,
           (SELECT coalesce(sum(len(listPag)), 0)::BIGINT FROM entries) AS listed_pages
    FROM partidas
    UNION ALL
    SELECT 'missing', 0, 0, 0, 0
)

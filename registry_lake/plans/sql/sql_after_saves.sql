-- What each office holds, before and after the saves.
SELECT phase, oficina_registral, count(*) AS row_count,
       count(DISTINCT partida_registral) AS records,
       coalesce(sum(list_count(asientos)), 0)::BIGINT AS entries,
       coalesce(sum(total_pages), 0)::BIGINT AS pages
FROM (
    SELECT 'before' AS phase, * FROM partidas
    UNION ALL BY NAME
    SELECT 'after' AS phase, * FROM upserted
)
GROUP BY ALL

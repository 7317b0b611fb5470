-- The one row of each id that counts, and how many others it has.
SELECT *, count(*) OVER (PARTITION BY partida_registral) - 1 AS rows_dropped
FROM partidas
QUALIFY 1 = row_number() OVER (
    PARTITION BY partida_registral
    ORDER BY scraped_at DESC NULLS LAST, len(asientos) DESC NULLS LAST, total_pages DESC NULLS LAST,
             busqueda_id DESC NULLS LAST, oficina_registral DESC NULLS LAST,
             raw_response DESC NULLS LAST
)

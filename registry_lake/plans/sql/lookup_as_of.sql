-- What each request would have seen.
WITH latest AS (
    SELECT request_id, partida,
           (SELECT max(save_seq) FROM valid_saves
            WHERE valid_saves.partida = requests.partida AND saved_at <= requested_at) AS save_seq
    FROM requests
), stored AS (
    SELECT partida_registral, max(total_pages) AS pages FROM partidas GROUP BY ALL
)
SELECT request_id,
       CASE
           WHEN save_seq IS NOT NULL THEN 'save'
           WHEN partida_registral IS NOT NULL THEN 'table'
           ELSE 'none'
       END AS answered_from,
       save_seq, if(save_seq IS NULL, pages, total_pages) AS total_pages
FROM latest
LEFT JOIN valid_saves USING (save_seq)
LEFT JOIN stored ON partida_registral = latest.partida

-- Every known id, and which layouts have it.
SELECT partida,
       partida IN (SELECT partida FROM legacy_folders) AS in_legacy,
       partida IN (SELECT partida_registral FROM partidas) AS in_table,
       partida IN (SELECT partida FROM listed_documents) AS in_documents
FROM (
    SELECT partida FROM legacy_folders
    UNION SELECT partida_registral FROM partidas
    UNION SELECT partida FROM listed_documents
)

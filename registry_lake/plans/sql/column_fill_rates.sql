-- Nulls and empty values of all 51 fields.
WITH cards AS (
    SELECT unnest(fichas) AS card FROM partidas
), structs AS (
    SELECT '' AS prefix, to_json(partidas) AS item FROM partidas
    UNION ALL SELECT 'asientos.', to_json(unnest(asientos)) FROM partidas
    UNION ALL SELECT 'asientos.listPag.', to_json(unnest(listPag)) FROM entries
    UNION ALL SELECT 'fichas.', to_json(card) FROM cards
    UNION ALL SELECT 'fichas.listPag.', to_json(unnest(card.listPag)) FROM cards
    UNION ALL SELECT 'folios.', to_json(unnest(folios)) FROM partidas
), cells AS (
    SELECT prefix || key AS field_path, type, value::VARCHAR AS text FROM structs, json_each(item)
), fields AS (
    SELECT replace(place[3:], '[]', '') AS field_path FROM expected_types
    UNION VALUES ('partida_registral'), ('busqueda_id')
)
SELECT field_path, count(type) AS holders, count(*) FILTER (type = 'NULL') AS null_values,
       count(*) FILTER (text IN ('""', '[]')) AS empty_values,
       (holders - null_values - empty_values) / nullif(holders, 0) AS fill_rate
FROM fields
LEFT JOIN cells USING (field_path)
GROUP BY field_path

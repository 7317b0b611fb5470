-- The first card of the first legacy record that starts with one.
SELECT top_keys.partida, json_array_length(text, '$.fichas')::INT AS n_fichas, field_name, json_type
FROM top_keys
JOIN texts USING (text_id)
WHERE top_keys.save_seq IS NULL AND path = '$.fichas[0]'
QUALIFY rank() OVER (ORDER BY top_keys.partida || '/') = 1

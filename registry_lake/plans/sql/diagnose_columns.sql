-- The misfits of the legacy records.
SELECT partida, json_path, split_part(json_path, '[', 1) AS column_name, expected AS expected_type,
       json_type AS actual_type, value::VARCHAR AS value_json
FROM misfit_values
JOIN texts USING (text_id)
WHERE save_seq IS NULL

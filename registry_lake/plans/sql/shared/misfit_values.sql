-- The values of strict JSON objects that do not have the type due at their place.
SELECT text_id, replace(fullkey, '"', '')[3:] AS json_path, expected, json_type, value
FROM json_nodes
JOIN strict_texts USING (text_id)
JOIN expected_types
  ON place = regexp_replace(regexp_replace(fullkey, '"(\w+)"', '\1', 'g'), '\[\d+\]', '[]', 'g')
WHERE json_type <> 'null'
  AND NOT (place = '$.raw_response' AND json_type = 'object')
  AND (json_type <> expected OR (expected = 'integer' AND try_cast(value AS INT) IS NULL))

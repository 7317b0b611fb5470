-- The keys of raw records that are strict objects, and of the elements of their sections.
SELECT partida, save_seq, saved_at, path, key AS field_name, json_type, text_id,
       if(path = '$', 'record', regexp_extract(path, '\w+')) AS section,
       if(path = '$', '$.' || key, '$.' || section || '[].' || key) IN (
           SELECT place FROM expected_types UNION VALUES ('$.partida_registral'), ('$.busqueda_id')
       ) AS in_schema
FROM json_nodes
JOIN judged USING (text_id)
WHERE verdict IN ('ok', 'misfit')
  AND regexp_full_match(path, '\$(\.(asientos|fichas|folios)\[\d+\])?')
  AND starts_with(fullkey, path || '.')

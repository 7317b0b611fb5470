-- The text of every OCR output, or why it has none.
WITH outputs AS (
    SELECT split_part(object_key, '/', 1) AS output_prefix,
           split_part(object_key, '/', 2)[length(output_prefix) + 6 : -6] AS partida,
           CASE WHEN json_valid(try(decode(content))) THEN try(decode(content)) END AS text,
           last_modified
    FROM bucket_objects
    WHERE output_prefix <> '' AND partida <> ''
      AND object_key = output_prefix || '/' || output_prefix || '_ocr_' || partida || '.json'
)
SELECT output_prefix, partida,
       CASE
           WHEN json_type(text) IS DISTINCT FROM 'OBJECT'
             OR len(json_keys(text)) > list_unique(json_keys(text)) THEN 'unreadable'
           WHEN json_type(text, '$.texto') = 'VARCHAR' THEN 'loaded'
           ELSE 'no_text'
       END AS outcome,
       CASE WHEN outcome = 'loaded' THEN text ->> '$.texto' END AS ocr_text,
       partida IN (SELECT partida_registral FROM partidas) AS has_record,
       epoch_us(TIMESTAMP '2025-01-01') - epoch_us(last_modified) <= 31536000000000 AS is_fresh
FROM outputs

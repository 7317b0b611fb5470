-- The kind and the usual members of every stored reply.
WITH replies AS (
    SELECT *, CASE WHEN root_type = 'object' THEN raw_response END AS reply
    FROM partidas
    LEFT JOIN strict_texts ON text_id = sha256(raw_response)
)
SELECT partida_registral,
       CASE
           WHEN raw_response IS NULL THEN 'missing'
           WHEN root_type IS NULL THEN 'text'
           WHEN root_type IN ('object', 'array') THEN root_type
           ELSE 'scalar'
       END AS raw_kind,
       CASE WHEN root_type IS NULL THEN raw_response END AS kept_text,
       len(json_keys(reply))::INT AS n_keys,
       CASE WHEN json_type(reply, '$.estado') = 'VARCHAR' THEN reply ->> '$.estado' END AS estado,
       CASE WHEN json_type(reply, '$.totalPag') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(reply ->> '$.totalPag' AS BIGINT) END AS total_pag,
       CASE WHEN json_type(reply, '$.sitio.vía') = 'VARCHAR'
           THEN reply ->> '$.sitio.vía' END AS via,
       CASE WHEN json_type(reply, '$.sitio.áreaM2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN (reply ->> '$.sitio.áreaM2')::DOUBLE END AS area_m2
FROM replies

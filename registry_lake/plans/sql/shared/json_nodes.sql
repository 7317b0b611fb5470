-- Every value of the raw records and stored replies that are in standard JSON syntax. DuckDB also
-- accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT text_id, node.key, node.parent, node.path, node.fullkey, node.value,
       CASE
           WHEN node.type = 'VARCHAR' THEN 'string'
           WHEN node.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(node.type)
           WHEN regexp_matches(node.value::VARCHAR, '^-?\d+$') THEN 'integer'
           ELSE 'float'
       END AS json_type
FROM (
    SELECT text_id,
           CASE WHEN json_valid(text) AND NOT regexp_matches(
               regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
           ) THEN text END AS standard_text
    FROM (
        SELECT text_id, text FROM texts
        UNION
        SELECT sha256(raw_response), raw_response FROM partidas
    )
), json_tree(standard_text) AS node

-- The keys and value types of the legacy records.
SELECT section, field_name, json_type, count(*) AS occurrences,
       count(DISTINCT partida) AS records, in_schema
FROM top_keys
WHERE save_seq IS NULL
GROUP BY ALL

-- The keys of saves that the schema lacks.
SELECT section, field_name, json_type, count(DISTINCT save_seq) AS saves,
       min(saved_at) AS first_seen, max(saved_at) AS last_seen
FROM top_keys
WHERE save_seq IS NOT NULL AND NOT in_schema
GROUP BY ALL

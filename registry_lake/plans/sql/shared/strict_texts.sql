-- The texts that are strict JSON, with the type of their one value.
SELECT text_id, any_value(json_type) FILTER (parent IS NULL) AS root_type
FROM json_nodes
GROUP BY text_id
HAVING count(*) = count(DISTINCT (parent, fullkey))

-- Every raw record with its verdict.
SELECT texts.*,
       CASE WHEN root_type = 'object' THEN coalesce(found, 0)::INT END AS misfits,
       CASE
           WHEN NOT present THEN 'missing'
           WHEN text IS NULL THEN 'bad_utf8'
           WHEN root_type IS NULL THEN 'bad_json'
           WHEN root_type <> 'object' THEN 'not_object'
           WHEN misfits > 0 THEN 'misfit'
           ELSE 'ok'
       END AS verdict
FROM texts
LEFT JOIN strict_texts USING (text_id)
LEFT JOIN (SELECT text_id, count(*) AS found FROM misfit_values GROUP BY text_id) USING (text_id)

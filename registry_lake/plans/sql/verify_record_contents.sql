-- Each valid legacy record against the table.
SELECT partida,
       CASE WHEN NOT is_stored THEN 'absent' WHEN in_all = '' THEN 'same' ELSE 'different' END
           AS outcome,
       CASE WHEN is_stored THEN in_all END AS differing_columns
FROM differences
WHERE save_seq IS NULL

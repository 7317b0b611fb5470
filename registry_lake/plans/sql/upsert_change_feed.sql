-- Each id's last valid save against the table.
SELECT partida, save_seq,
       CASE WHEN NOT is_stored THEN 'insert' WHEN in_content = '' THEN 'unchanged' ELSE 'update' END
           AS change_type,
       CASE WHEN is_stored THEN in_content END AS changed_columns
FROM differences
WHERE save_seq IN (SELECT max(save_seq) FROM differences GROUP BY partida)

-- The verdict on each legacy record.
SELECT partida, verdict, misfits, verdict = 'ok' AS is_valid FROM judged WHERE save_seq IS NULL

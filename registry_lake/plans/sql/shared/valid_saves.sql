-- Each save with an id and a valid payload, once.
SELECT * FROM normalized WHERE save_seq IS NOT NULL

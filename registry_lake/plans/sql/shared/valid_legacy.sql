-- The valid legacy records.
SELECT * FROM normalized WHERE save_seq IS NULL

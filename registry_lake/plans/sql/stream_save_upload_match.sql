-- Each save's first upload within the following hour.
SELECT save_seq, saves.partida, upload_seq,
       (epoch_us(uploaded_at) - epoch_us(saved_at)) // 1000000 AS wait_seconds
FROM record_saves AS saves
LEFT JOIN document_uploads AS uploads
  ON uploads.partida = saves.partida AND pdf_bytes IS NOT NULL
 AND epoch_us(uploaded_at) - epoch_us(saved_at) BETWEEN 0 AND 3600000000
WHERE saves.partida IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY save_seq ORDER BY uploaded_at, upload_seq) = 1

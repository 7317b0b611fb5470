-- When each record had both a valid save and a PDF.
SELECT partida, min(saved_at) AS metadata_at, min(uploaded_at) AS document_at,
       greatest(metadata_at, document_at) AS completed_at
FROM valid_saves
JOIN document_uploads USING (partida)
WHERE pdf_bytes IS NOT NULL
GROUP BY partida

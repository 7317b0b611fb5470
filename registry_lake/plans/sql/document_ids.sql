-- The ids with a current PDF.
SELECT partida FROM listed_documents

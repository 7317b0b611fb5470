-- The typed replies as JSON text.
SELECT export_seq, to_json(raw_response)::VARCHAR AS raw_response FROM typed_scrapes

-- Each lookup once, with its defaults filled in and the OCR output that it asks for.
SELECT DISTINCT request_id, partida, requested_at,
       coalesce(output_prefix, 'linked') AS prefix,
       coalesce(ttl_seconds, 31536000)::HUGEINT * 1000000 AS ttl_micros,
       prefix || '/' || prefix || '_ocr_' || partida || '.json' AS output_key
FROM lookup_requests

-- Whether each lookup's OCR output is recent enough.
SELECT request_id, output_key, last_modified,
       coalesce(epoch_us(requested_at) - epoch_us(last_modified) <= ttl_micros, false) AS is_recent
FROM requests
LEFT JOIN bucket_objects ON object_key = output_key

-- The answer to each key request.
SELECT DISTINCT request_id, object_key, last_modified IS NOT NULL AS found, last_modified,
       coalesce(epoch_us(requested_at) - epoch_us(last_modified)
                <= coalesce(ttl_seconds, 31536000)::HUGEINT * 1000000, false) AS within_ttl
FROM key_requests
LEFT JOIN bucket_objects USING (object_key)

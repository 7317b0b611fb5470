-- The OCR outputs that expire on each day.
WITH days AS (
    SELECT split_part(object_key, '/', 1) AS output_prefix,
           (last_modified AT TIME ZONE 'UTC' + to_seconds(31536000))::DATE AS expiry_date,
           count(*) AS outputs, sum(size_bytes)::BIGINT AS total_bytes
    FROM bucket_objects
    WHERE regexp_full_match(
        object_key, '[^/]+/' || regexp_escape(output_prefix) || '_ocr_[^/]+\.json'
    )
    GROUP BY ALL
)
SELECT *,
       (SELECT coalesce(sum(outputs), 0)::BIGINT FROM days AS later
        WHERE later.output_prefix = days.output_prefix AND later.expiry_date > days.expiry_date)
           AS still_fresh
FROM days

-- Per day, what the requests found.
WITH aged AS (
    SELECT *, epoch_us(requested_at) - epoch_us(greatest(
        (SELECT last_modified FROM bucket_objects WHERE object_key = output_key),
        (SELECT max(uploaded_at) FROM ocr_uploads
         WHERE ocr_uploads.partida = requests.partida AND output_prefix = prefix
           AND body IS NOT NULL AND uploaded_at <= requested_at)
    )) AS age
    FROM requests
    WHERE partida IS NOT NULL
)
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, prefix AS output_prefix,
       count(*) AS requests, count(*) FILTER (age <= ttl_micros) AS fresh,
       count(*) FILTER (age > ttl_micros) AS expired, count(*) FILTER (age IS NULL) AS missing,
       fresh / count(*) AS hit_rate
FROM aged
GROUP BY 1, 2

-- Each uploaded output's last upload and lapses.
WITH spaced AS (
    SELECT *, epoch_us(uploaded_at) - epoch_us(
        lag(uploaded_at) OVER (PARTITION BY output_prefix, partida ORDER BY uploaded_at)
    ) AS gap
    FROM (SELECT DISTINCT * FROM ocr_uploads)
    WHERE partida IS NOT NULL AND output_prefix IS NOT NULL AND body IS NOT NULL
)
SELECT output_prefix, partida, count(*) AS uploads, max(uploaded_at) AS last_uploaded,
       last_uploaded + to_seconds(604800) AS expires_at,
       expires_at >= TIMESTAMPTZ '2025-04-01 00:00:00Z' AS is_fresh,
       count(*) FILTER (gap > 604800000000) AS lapses
FROM spaced
GROUP BY output_prefix, partida

-- The records that were not scraped within a year of the snapshot.
WITH aged AS (
    SELECT partida_registral, max(scraped) AS last_scraped,
           epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00Z') - epoch_us(last_scraped) AS age
    FROM scrapes
    GROUP BY partida_registral
)
SELECT partida_registral, if(age IS NULL, 'unknown', 'old') AS reason, last_scraped,
       (age // 86400000000)::INT AS age_days
FROM aged
WHERE age IS NULL OR age > 31536000000000

-- The stored rows, with their scrape time as an instant where it is a real one.
SELECT *,
       CASE WHEN NOT starts_with(scraped_at, '0000') AND regexp_full_match(
           scraped_at,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
               || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
       ) THEN try_cast(
           scraped_at || if(regexp_matches(scraped_at[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ
       ) END AS scraped
FROM partidas

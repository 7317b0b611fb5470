-- Entries per office and month.
WITH months AS (
    SELECT oficina_registral, date_trunc('month', entry_date)::DATE AS month_start,
           count(*) AS entries, count(DISTINCT partida_registral) AS records
    FROM entries
    WHERE entry_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, sum(earlier.entries)::BIGINT - year_before AS trailing_year, year_before
FROM months AS this, LATERAL (
    SELECT coalesce(sum(entries), 0)::BIGINT AS year_before FROM months
    WHERE oficina_registral IS NOT DISTINCT FROM this.oficina_registral
      AND date_diff('month', month_start, this.month_start) = 12
)
JOIN months AS earlier
  ON earlier.oficina_registral IS NOT DISTINCT FROM this.oficina_registral
 AND date_diff('month', earlier.month_start, this.month_start) BETWEEN 0 AND 12
GROUP BY 1, 2, 3, 4, year_before

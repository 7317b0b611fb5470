-- Records, entries and pages per office and act.
SELECT oficina_registral, codActo AS cod_acto, count(DISTINCT partida_registral) AS records,
       count(*) AS entries, coalesce(sum(numPag), 0)::BIGINT AS pages
FROM entries
GROUP BY ALL

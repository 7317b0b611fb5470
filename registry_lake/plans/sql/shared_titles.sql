-- The titles of more than one record.
SELECT regPubId AS reg_pub_id, oficRegId AS ofic_reg_id, aaTitu AS aa_titu, numTitu AS num_titu,
       count(DISTINCT partida_registral) AS records, min(partida_registral) AS first_partida,
       max(partida_registral) AS last_partida,
       coalesce(string_agg(DISTINCT codActo, ',' ORDER BY codActo), '') AS acts
FROM entries
WHERE regPubId <> '' AND oficRegId <> '' AND aaTitu <> '' AND numTitu <> ''
GROUP BY ALL
HAVING records > 1

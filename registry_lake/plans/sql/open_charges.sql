-- The charges without a release.
SELECT partida_registral, nsAsiento AS ns_asiento, min(codActo) AS cod_acto,
       min(entry_date) AS entry_date
FROM entries AS charge
WHERE letraRubro = 'D' AND nsAsiento <> '' AND NOT EXISTS (
    FROM entries
    WHERE partida_registral = charge.partida_registral
      AND letraRubro = 'E' AND numRef = charge.nsAsiento
)
GROUP BY ALL

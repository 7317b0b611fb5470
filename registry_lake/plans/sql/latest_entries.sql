-- Each record's latest entry per rubric.
SELECT partida_registral, letraRubro AS letra_rubro, entry_date, aaTitu AS aa_titu,
       numTitu AS num_titu, codActo AS cod_acto
FROM entries
WHERE letraRubro IS NOT NULL AND entry_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY partida_registral, letraRubro
    ORDER BY entry_date DESC, aaTitu DESC NULLS LAST, numTitu DESC NULLS LAST,
             codActo DESC NULLS LAST
)

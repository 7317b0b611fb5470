-- The flat entries.
SELECT partida_registral, oficina_registral, pos, codActo AS cod_acto, letraRubro AS letra_rubro,
       aaTitu AS aa_titu, numTitu AS num_titu, numPag AS num_pag, entry_date,
       year(entry_date)::INT AS entry_year
FROM entries

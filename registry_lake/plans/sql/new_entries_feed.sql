-- The titles that saves add to stored records.
WITH saved AS (
    SELECT partida, save_seq, saved_at, unnest(asientos) AS entry,
           generate_subscripts(asientos, 1) AS pos
    FROM valid_saves
    WHERE partida IN (SELECT partida_registral FROM partidas)
)
SELECT partida, entry.aaTitu AS aa_titu, entry.numTitu AS num_titu, save_seq, saved_at,
       entry.codActo AS cod_acto
FROM saved
ANTI JOIN entries
  ON partida_registral = partida AND aaTitu = entry.aaTitu AND numTitu = entry.numTitu
WHERE aa_titu <> '' AND num_titu <> ''
QUALIFY row_number() OVER (PARTITION BY partida, aa_titu, num_titu ORDER BY save_seq, pos) = 1

-- One row per run of saves with the same state.
WITH states AS (
    SELECT partida, save_seq, saved_at, oficina_registral, total_pages,
           len(asientos)::INT AS n_asientos,
           row_number() OVER (PARTITION BY partida ORDER BY save_seq) - row_number() OVER (
               PARTITION BY partida, oficina_registral, total_pages, len(asientos) ORDER BY save_seq
           ) AS run
    FROM valid_saves
), runs AS (
    SELECT partida, oficina_registral, total_pages, n_asientos, min(save_seq) AS first_seq,
           count(*) AS saves, arg_min(saved_at, save_seq) AS valid_from
    FROM states
    GROUP BY partida, oficina_registral, total_pages, n_asientos, run
)
SELECT partida, (row_number() OVER in_order)::INT AS version_no, * EXCLUDE (partida),
       lead(valid_from) OVER in_order AS valid_to
FROM runs
WINDOW in_order AS (PARTITION BY partida ORDER BY first_seq)

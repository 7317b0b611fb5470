-- Each record, and the others that it stems from.
SELECT DISTINCT partida_registral AS child, numPartida AS parent
FROM entries
WHERE numPartida <> '' AND numPartida <> partida_registral

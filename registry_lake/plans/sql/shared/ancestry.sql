-- Each stored id with itself and all that it stems from, at the least number of links.
WITH RECURSIVE walk (id, ancestor, depth) USING KEY (id, ancestor) AS (
    SELECT DISTINCT partida_registral, partida_registral, 0 FROM partidas
    UNION ALL
    SELECT DISTINCT step.id, parent, step.depth + 1
    FROM walk AS step
    JOIN links ON child = step.ancestor
    ANTI JOIN recurring.walk AS seen ON seen.id = step.id AND seen.ancestor = parent
)
SELECT * FROM walk

-- The ids with at least a thousandth of the requests.
SELECT partida, count(*) AS est_requests
FROM requests
WHERE partida IS NOT NULL
GROUP BY partida
HAVING est_requests * 1000 >= (SELECT count(partida) FROM requests)

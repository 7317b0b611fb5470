-- Objects and bytes by kind and month.
WITH kinds AS (
    SELECT size_bytes, strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m') AS modified_month,
           CASE
               WHEN NOT contains(object_key, '/') THEN 'root'
               WHEN split_part(object_key, '/', 1) IN (SELECT partida FROM legacy_folders)
                   THEN 'legacy'
               ELSE split_part(object_key, '/', 1)
           END AS kind
    FROM bucket_objects
)
SELECT kind, modified_month, count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       max(size_bytes) AS max_bytes, count(*) FILTER (size_bytes = 0) AS empty_objects
FROM kinds
GROUP BY ROLLUP (kind, modified_month)
HAVING objects > 0

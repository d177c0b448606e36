-- Objects staged more than once under different ids.
SELECT bucket, object_name, count(*) AS copies, min(id) AS first_id, list_sort(list(id)) AS ids
FROM staging GROUP BY bucket, object_name, raw_payload HAVING count(*) > 1

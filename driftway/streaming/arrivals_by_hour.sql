-- Staged rows per UTC hour of arrival and object stem.
SELECT date_trunc('hour', received_at) AS window_start,
       regexp_replace(regexp_replace(regexp_extract(object_name, '([^/]*)$', 1), '\.[^.]*$', ''), '-[0-9]+$', '') AS stem,
       count(*) AS rows
FROM staging GROUP BY ALL

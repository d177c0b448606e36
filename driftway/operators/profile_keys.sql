-- Keys per object stem with payload counts by JSON value type (objects without _raw, all statuses).
WITH p AS (
  SELECT object_name, raw_payload FROM staging
  WHERE json_type(raw_payload) = 'OBJECT' AND NOT list_contains(json_keys(raw_payload), '_raw')
), e AS (
  SELECT regexp_replace(regexp_replace(regexp_extract(object_name, '([^/]*)$', 1), '\.[^.]*$', ''), '-[0-9]+$', '') AS stem,
         j.key AS key, j.type AS type
  FROM p, json_each(p.raw_payload) j
)
SELECT stem, key, count(*) AS rows,
       count(*) FILTER (WHERE type = 'VARCHAR') AS n_string,
       count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT')) AS n_integer,
       count(*) FILTER (WHERE type = 'DOUBLE') AS n_decimal,
       count(*) FILTER (WHERE type = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (WHERE type = 'NULL') AS n_null,
       count(*) FILTER (WHERE type = 'ARRAY') AS n_array,
       count(*) FILTER (WHERE type = 'OBJECT') AS n_object
FROM e GROUP BY stem, key

-- Column type per stem and key: time-like keys and mixed values give string; all 32-bit integers give int,
-- wider integers bigint, all arrays or objects json.
WITH p AS (
  SELECT object_name, raw_payload FROM staging
  WHERE json_type(raw_payload) = 'OBJECT' AND NOT list_contains(json_keys(raw_payload), '_raw')
), e AS (
  SELECT regexp_replace(regexp_replace(regexp_extract(object_name, '([^/]*)$', 1), '\.[^.]*$', ''), '-[0-9]+$', '') AS stem,
         j.key AS key, j.type AS type, j.value AS value
  FROM p, json_each(p.raw_payload) j
), c AS (
  SELECT stem, key,
         count(*) FILTER (WHERE type <> 'NULL') AS nonnull,
         count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT')) AS integers,
         count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT')
                          AND TRY_CAST(CAST(value AS VARCHAR) AS BIGINT) BETWEEN -2147483648 AND 2147483647) AS int32,
         count(*) FILTER (WHERE type IN ('ARRAY', 'OBJECT')) AS nested
  FROM e GROUP BY stem, key
)
SELECT stem, key,
       CASE WHEN contains(key, 'date') OR contains(key, 'time') OR suffix(key, '_at') OR key = 'signed_up' THEN 'string'
            WHEN nonnull = 0 THEN 'string'
            WHEN integers = nonnull AND int32 = nonnull THEN 'int'
            WHEN integers = nonnull THEN 'bigint'
            WHEN nested = nonnull THEN 'json'
            ELSE 'string' END AS data_type
FROM c

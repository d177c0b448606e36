-- A legal, unique column name per distinct top-level key; reserved names get '_', collisions _2, _3, ...
WITH k AS (
  SELECT DISTINCT unnest(json_keys(raw_payload)) AS key FROM staging
  WHERE json_type(raw_payload) = 'OBJECT' AND NOT list_contains(json_keys(raw_payload), '_raw')
), b1 AS (
  SELECT key, regexp_replace(regexp_replace(lower(key), '[^a-z0-9_]+', '_', 'g'), '^_+|_+$', '', 'g') AS b FROM k
), b2 AS (
  SELECT key, CASE WHEN b = '' OR regexp_matches(b, '^[0-9]') THEN 'c_' || b ELSE b END AS b FROM b1
), b3 AS (
  SELECT key, CASE WHEN b IN ('select', 'from', 'where', 'group', 'order', 'by', 'table', 'user', 'limit', 'join', 'and',
                              'or', 'not', 'null', 'timestamp', 'source_id', 'source_object') THEN b || '_' ELSE b END AS base
  FROM b2
)
SELECT key, CASE WHEN n = 1 THEN base ELSE base || '_' || n END AS column_name
FROM (SELECT key, base, row_number() OVER (PARTITION BY base ORDER BY key) AS n FROM b3)

-- Orders under the model rules, for DuckDB: pending, processing or accepted rows with an order
-- key; every text column turns '' into NULL; int fields must cast.
WITH s AS (
  SELECT id, object_name, raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status IN ('pending', 'processing', 'accepted')
), t AS (
  SELECT id, object_name, k,
         nullif(json_extract_string(p, '$.customer_email'), '') AS customer_email,
         nullif(json_extract_string(p, '$.ordered_at'), '') AS ordered_at,
         nullif(json_extract_string(p, '$.order_date'), '') AS order_date,
         json_extract_string(p, '$.price_cents') AS price_cents,
         json_extract_string(p, '$.quantity') AS quantity,
         nullif(json_extract_string(p, '$.item'), '') AS item,
         CASE WHEN json_type(p, '$.items') <> 'NULL' THEN CAST(json_extract(p, '$.items') AS VARCHAR) END AS items
  FROM s
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(quantity, '[+-]?[0-9]+') AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(price_cents, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(regexp_extract(price_cents, '[+-]?[0-9]+') AS BIGINT) END AS pc
  FROM t
)
SELECT id AS source_id, object_name AS source_object, customer_email, ordered_at, order_date,
       CAST(pc AS INTEGER) AS price_cents, CAST(q AS INTEGER) AS quantity, item, items
FROM c
WHERE list_has_any(k, ['customer_email', 'ordered_at', 'order_date'])
  AND (coalesce(quantity, '') = '' OR q BETWEEN -2147483648 AND 2147483647)
  AND (coalesce(price_cents, '') = '' OR pc BETWEEN -2147483648 AND 2147483647)

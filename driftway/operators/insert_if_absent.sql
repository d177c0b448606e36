-- prod_orders unchanged, plus each plan order whose source_id prod_orders does not hold yet.
WITH new_rows AS (
  WITH s AS (
    SELECT id, object_name, raw_payload AS p,
           CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
    FROM staging WHERE status IN ('pending', 'processing')
  ), t AS (
    SELECT id, object_name, k,
           json_extract_string(p, '$.customer_email') AS customer_email,
           json_extract_string(p, '$.item') AS item,
           json_extract_string(p, '$.quantity') AS quantity,
           json_extract_string(p, '$.price_cents') AS price_cents,
           json_extract_string(p, '$.ordered_at') AS ordered_at,
           json_extract_string(p, '$.notes') AS notes,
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
  SELECT id AS source_id, object_name AS source_object, customer_email, item,
         CAST(q AS INTEGER) AS quantity, CAST(pc AS INTEGER) AS price_cents, ordered_at, notes, items
  FROM c
  WHERE list_has_any(k, ['item', 'items', 'customer_email', 'customer'])
    AND customer_email IS NOT NULL
    AND (coalesce(quantity, '') = '' OR q BETWEEN -2147483648 AND 2147483647)
    AND (coalesce(price_cents, '') = '' OR pc BETWEEN -2147483648 AND 2147483647)
)
SELECT * FROM prod_orders
UNION ALL
SELECT * FROM new_rows WHERE source_id NOT IN (SELECT source_id FROM prod_orders)

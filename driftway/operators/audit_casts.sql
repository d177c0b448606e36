-- Values of open rows that a taking plan entity cannot cast into its int column.
WITH s AS (
  SELECT id, raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status IN ('pending', 'processing')
), b AS (
  SELECT id, p,
    list_has_any(k, ['item', 'items', 'customer_email', 'customer'])
      AND json_extract_string(p, '$.customer_email') IS NOT NULL AS o,
    list_has_any(k, ['name', 'full_name', 'email', 'email_address', 'plan'])
      AND coalesce(nullif(json_extract_string(p, '$.email_address'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS u,
    list_has_any(k, ['user', 'email', 'rating', 'score', 'comment', 'feedback'])
      AND coalesce(nullif(json_extract_string(p, '$.user'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS f
  FROM s
), v AS (
  SELECT id, 'orders' AS entity, 'quantity' AS column_name, json_extract_string(p, '$.quantity') AS value FROM b WHERE o
  UNION ALL SELECT id, 'orders', 'price_cents', json_extract_string(p, '$.price_cents') FROM b WHERE o
  UNION ALL SELECT id, 'users', 'age', json_extract_string(p, '$.age') FROM b WHERE u
  UNION ALL SELECT id, 'feedback', 'rating', json_extract_string(p, '$.rating') FROM b WHERE f
)
SELECT id, entity, column_name, value FROM v
WHERE regexp_replace(coalesce(value, ''), '^\s+|\s+$', '', 'g') <> ''
  AND NOT coalesce(regexp_full_match(value, '\s*[+-]?[0-9]+\s*')
                   AND TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)

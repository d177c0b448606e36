-- Each open row with every plan entity whose filter it passes (casts ignored); entity NULL when none does.
WITH s AS (
  SELECT id, raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status IN ('pending', 'processing')
), f AS (
  SELECT id,
    list_has_any(k, ['item', 'items', 'customer_email', 'customer'])
      AND json_extract_string(p, '$.customer_email') IS NOT NULL AS o,
    list_has_any(k, ['name', 'full_name', 'email', 'email_address', 'plan'])
      AND coalesce(nullif(json_extract_string(p, '$.email_address'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS u,
    list_has_any(k, ['user', 'email', 'rating', 'score', 'comment', 'feedback'])
      AND coalesce(nullif(json_extract_string(p, '$.user'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS fb
  FROM s
)
SELECT id, 'orders' AS entity FROM f WHERE o
UNION ALL SELECT id, 'users' FROM f WHERE u
UNION ALL SELECT id, 'feedback' FROM f WHERE fb
UNION ALL SELECT id, NULL FROM f WHERE NOT (o OR u OR fb)

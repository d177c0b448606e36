-- Staged rows of any status each plan entity's filter takes (casts ignored); 'none' for rows none takes.
WITH s AS (
  SELECT raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging
), f AS (
  SELECT
    list_has_any(k, ['item', 'items', 'customer_email', 'customer'])
      AND json_extract_string(p, '$.customer_email') IS NOT NULL AS o,
    list_has_any(k, ['name', 'full_name', 'email', 'email_address', 'plan'])
      AND coalesce(nullif(json_extract_string(p, '$.email_address'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS u,
    list_has_any(k, ['user', 'email', 'rating', 'score', 'comment', 'feedback'])
      AND coalesce(nullif(json_extract_string(p, '$.user'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS fb
  FROM s
)
SELECT 'orders' AS entity, count(*) FILTER (WHERE o) AS rows FROM f HAVING count(*) FILTER (WHERE o) > 0
UNION ALL SELECT 'users', count(*) FILTER (WHERE u) FROM f HAVING count(*) FILTER (WHERE u) > 0
UNION ALL SELECT 'feedback', count(*) FILTER (WHERE fb) FROM f HAVING count(*) FILTER (WHERE fb) > 0
UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT (o OR u OR fb)) FROM f HAVING count(*) FILTER (WHERE NOT (o OR u OR fb)) > 0

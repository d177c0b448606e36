-- Open rows and entities where the plan and model filters disagree (casts ignored).
WITH s AS (
  SELECT id, raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status IN ('pending', 'processing')
), f AS (
  SELECT id,
    list_has_any(k, ['item', 'items', 'customer_email', 'customer'])
      AND json_extract_string(p, '$.customer_email') IS NOT NULL AS po,
    list_has_any(k, ['name', 'full_name', 'email', 'email_address', 'plan'])
      AND coalesce(nullif(json_extract_string(p, '$.email_address'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS pu,
    list_has_any(k, ['user', 'email', 'rating', 'score', 'comment', 'feedback'])
      AND coalesce(nullif(json_extract_string(p, '$.user'), ''), nullif(json_extract_string(p, '$.email'), '')) IS NOT NULL AS pf,
    list_has_any(k, ['customer_email', 'ordered_at', 'order_date']) AS mo,
    list_has_any(k, ['email', 'email_address']) AS mu,
    list_has_any(k, ['rating', 'score', 'comment', 'feedback']) AS mf
  FROM s
)
SELECT id, 'orders' AS entity, po AS in_plan, mo AS in_model FROM f WHERE po <> mo
UNION ALL SELECT id, 'users', pu, mu FROM f WHERE pu <> mu
UNION ALL SELECT id, 'feedback', pf, mf FROM f WHERE pf <> mf

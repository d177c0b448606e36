-- Each column of the plan tables with its declared spec and observed row and NULL counts.
WITH plan_orders AS (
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
    AND (trim(coalesce(quantity, '')) = '' OR q BETWEEN -2147483648 AND 2147483647)
    AND (trim(coalesce(price_cents, '')) = '' OR pc BETWEEN -2147483648 AND 2147483647)
),
plan_users AS (
  WITH s AS (
    SELECT id, object_name, raw_payload AS p,
           CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
    FROM staging WHERE status IN ('pending', 'processing')
  ), t AS (
    SELECT id, object_name, k,
           coalesce(nullif(json_extract_string(p, '$.email_address'), ''), nullif(json_extract_string(p, '$.email'), '')) AS email,
           json_extract_string(p, '$.name') AS name,
           json_extract_string(p, '$.full_name') AS full_name,
           json_extract_string(p, '$.plan') AS plan,
           json_extract_string(p, '$.signed_up') AS signed_up,
           json_extract_string(p, '$.signup_date') AS signup_date,
           json_extract_string(p, '$.age') AS age,
           json_extract_string(p, '$.company') AS company,
           json_extract_string(p, '$.referral_code') AS referral_code,
           CASE WHEN json_type(p, '$.tags') <> 'NULL' THEN CAST(json_extract(p, '$.tags') AS VARCHAR) END AS tags
    FROM s
  ), c AS (
    SELECT *, CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*')
                   THEN TRY_CAST(regexp_extract(age, '[+-]?[0-9]+') AS BIGINT) END AS a
    FROM t
  )
  SELECT id AS source_id, object_name AS source_object, email, name, full_name, plan, signed_up, signup_date,
         CAST(a AS INTEGER) AS age, company, referral_code, tags
  FROM c
  WHERE list_has_any(k, ['name', 'full_name', 'email', 'email_address', 'plan'])
    AND email IS NOT NULL
    AND (trim(coalesce(age, '')) = '' OR a BETWEEN -2147483648 AND 2147483647)
),
plan_feedback AS (
  WITH s AS (
    SELECT id, object_name, raw_payload AS p,
           CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
    FROM staging WHERE status IN ('pending', 'processing')
  ), t AS (
    SELECT id, object_name, k,
           coalesce(nullif(json_extract_string(p, '$.user'), ''), nullif(json_extract_string(p, '$.email'), '')) AS email,
           json_extract_string(p, '$.user') AS "user",
           json_extract_string(p, '$.rating') AS rating,
           json_extract_string(p, '$.score') AS score,
           json_extract_string(p, '$.comment') AS comment,
           json_extract_string(p, '$.feedback') AS feedback,
           json_extract_string(p, '$.submitted_at') AS submitted_at,
           json_extract_string(p, '$.timestamp') AS "timestamp"
    FROM s
  ), c AS (
    SELECT *, CASE WHEN regexp_full_match(rating, '\s*[+-]?[0-9]+\s*')
                   THEN TRY_CAST(regexp_extract(rating, '[+-]?[0-9]+') AS BIGINT) END AS r
    FROM t
  )
  SELECT id AS source_id, object_name AS source_object, email, "user", CAST(r AS INTEGER) AS rating,
         score, comment, feedback, submitted_at, "timestamp"
  FROM c
  WHERE list_has_any(k, ['user', 'email', 'rating', 'score', 'comment', 'feedback'])
    AND email IS NOT NULL
    AND (trim(coalesce(rating, '')) = '' OR r BETWEEN -2147483648 AND 2147483647)
),
text_plan_orders AS (SELECT COLUMNS(*)::VARCHAR FROM plan_orders),
text_plan_users AS (SELECT COLUMNS(*)::VARCHAR FROM plan_users),
text_plan_feedback AS (SELECT COLUMNS(*)::VARCHAR FROM plan_feedback),
counts AS (
  SELECT 'plan.orders' AS rule_id, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls
  FROM text_plan_orders UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
  UNION ALL
  SELECT 'plan.users' AS rule_id, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls
  FROM text_plan_users UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
  UNION ALL
  SELECT 'plan.feedback' AS rule_id, column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls
  FROM text_plan_feedback UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY column_name
),
sizes AS (
  SELECT 'plan.orders' AS rule_id, count(*) AS n FROM plan_orders
  UNION ALL SELECT 'plan.users', count(*) FROM plan_users
  UNION ALL SELECT 'plan.feedback', count(*) FROM plan_feedback
),
spec AS (
  SELECT DISTINCT rule_id, position, column_name, data_type, source_keys FROM field_specs
  WHERE rule_id IN ('plan.orders', 'plan.users', 'plan.feedback')
)
SELECT spec.rule_id, spec.position, spec.column_name, spec.data_type, spec.source_keys,
       sizes.n AS rows, coalesce(counts.nulls, sizes.n) AS nulls
FROM spec
JOIN sizes ON sizes.rule_id = spec.rule_id
LEFT JOIN counts ON counts.rule_id = spec.rule_id AND counts.column_name = spec.column_name

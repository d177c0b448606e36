-- Subscription plans of each user address as consecutive periods; redelivered payloads count once.
WITH p AS (
  SELECT id, bucket, object_name, received_at, raw_payload,
         json_extract_string(raw_payload, '$.email') AS a, json_extract_string(raw_payload, '$.email_address') AS b,
         lower(regexp_replace(json_extract_string(raw_payload, '$.plan'), '^\s+|\s+$', '', 'g')) AS plan
  FROM staging
  WHERE json_type(raw_payload) = 'OBJECT' AND NOT list_contains(json_keys(raw_payload), '_raw')
), s AS (
  SELECT *, lower(coalesce(nullif(regexp_replace(a, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(b, '^\s+|\s+$', '', 'g'), ''))) AS email
  FROM p
  QUALIFY row_number() OVER (PARTITION BY bucket, object_name, raw_payload ORDER BY received_at, id) = 1
), c AS (
  SELECT *, plan IS DISTINCT FROM lag(plan) OVER (PARTITION BY email ORDER BY received_at, id) AS changed
  FROM s WHERE email IS NOT NULL AND plan <> ''
), n AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY email ORDER BY received_at, id) AS period FROM c
), g AS (
  SELECT email, period, any_value(plan) AS plan, min(received_at) AS valid_from, count(*) AS rows FROM n GROUP BY email, period
)
SELECT email, CAST(period AS INTEGER) AS period, plan, valid_from,
       lead(valid_from) OVER (PARTITION BY email ORDER BY period) AS valid_to, rows
FROM g

-- prod_users conformed to the model users columns, then the model users of the cycle in flight.
WITH new_rows AS (
  WITH s AS (
    SELECT id, object_name, raw_payload AS p,
           CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
    FROM staging WHERE status = 'processing'
  ), t AS (
    SELECT id, object_name, k,
           coalesce(nullif(json_extract_string(p, '$.email'), ''), nullif(json_extract_string(p, '$.email_address'), '')) AS email,
           coalesce(nullif(json_extract_string(p, '$.name'), ''), nullif(json_extract_string(p, '$.full_name'), '')) AS full_name,
           nullif(json_extract_string(p, '$.plan'), '') AS plan,
           nullif(json_extract_string(p, '$.company'), '') AS company,
           nullif(json_extract_string(p, '$.signed_up'), '') AS signup_date,
           json_extract_string(p, '$.age') AS age,
           CASE WHEN json_type(p, '$.tags') <> 'NULL' THEN CAST(json_extract(p, '$.tags') AS VARCHAR) END AS tags,
           nullif(json_extract_string(p, '$.referral_code'), '') AS referral_code
    FROM s
  ), c AS (
    SELECT *, CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*')
                   THEN TRY_CAST(regexp_extract(age, '[+-]?[0-9]+') AS BIGINT) END AS a
    FROM t
  )
  SELECT id AS source_id, object_name AS source_object, email, full_name, plan, company, signup_date,
         CAST(a AS INTEGER) AS age, tags, referral_code
  FROM c
  WHERE list_has_any(k, ['email', 'email_address'])
    AND (coalesce(age, '') = '' OR a BETWEEN -2147483648 AND 2147483647)
)
SELECT source_id, source_object, email, full_name, plan, company, signup_date, CAST(age AS INTEGER) AS age, tags, referral_code
FROM prod_users
UNION ALL
SELECT * FROM new_rows

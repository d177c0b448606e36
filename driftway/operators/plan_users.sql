-- Users under the plan rules, for DuckDB: open rows with a user key whose e-mail, taken from
-- email_address before email with blanks passed over, is not NULL; age must cast.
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
  AND (coalesce(age, '') = '' OR a BETWEEN -2147483648 AND 2147483647)

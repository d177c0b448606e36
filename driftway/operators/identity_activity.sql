-- Plan orders, user records and feedback rows per trimmed, lower-cased identity address.
WITH s AS (
  SELECT raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status IN ('pending', 'processing')
), v AS (
  SELECT k,
    json_extract_string(p, '$.customer_email') AS ce,
    coalesce(nullif(json_extract_string(p, '$.email_address'), ''), nullif(json_extract_string(p, '$.email'), '')) AS ue,
    coalesce(nullif(json_extract_string(p, '$.user'), ''), nullif(json_extract_string(p, '$.email'), '')) AS fe,
    [json_extract_string(p, '$.quantity'), json_extract_string(p, '$.price_cents')] AS oi,
    [json_extract_string(p, '$.age')] AS ui,
    [json_extract_string(p, '$.rating')] AS fi
  FROM s
), b AS (
  SELECT *,
    list_has_any(k, ['item', 'items', 'customer_email', 'customer']) AND ce IS NOT NULL AS o,
    list_has_any(k, ['name', 'full_name', 'email', 'email_address', 'plan']) AND ue IS NOT NULL AS u,
    list_has_any(k, ['user', 'email', 'rating', 'score', 'comment', 'feedback']) AND fe IS NOT NULL AS f,
    len(list_filter(oi, lambda x: trim(coalesce(x, '')) <> '' AND NOT coalesce(regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(regexp_extract(x, '[+-]?[0-9]+') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))) > 0 AS ob,
    len(list_filter(ui, lambda x: trim(coalesce(x, '')) <> '' AND NOT coalesce(regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(regexp_extract(x, '[+-]?[0-9]+') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))) > 0 AS ub,
    len(list_filter(fi, lambda x: trim(coalesce(x, '')) <> '' AND NOT coalesce(regexp_full_match(x, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(regexp_extract(x, '[+-]?[0-9]+') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))) > 0 AS fb
  FROM v
), a AS (
  SELECT nullif(lower(regexp_replace(ce, '^\s+|\s+$', '', 'g')), '') AS email, 'orders' AS entity FROM b WHERE o AND NOT ob
  UNION ALL SELECT nullif(lower(regexp_replace(ue, '^\s+|\s+$', '', 'g')), ''), 'users' FROM b WHERE u AND NOT ub
  UNION ALL SELECT nullif(lower(regexp_replace(fe, '^\s+|\s+$', '', 'g')), ''), 'feedback' FROM b WHERE f AND NOT fb
)
SELECT email, count(*) FILTER (WHERE entity = 'orders') AS orders, count(*) FILTER (WHERE entity = 'users') AS users,
       count(*) FILTER (WHERE entity = 'feedback') AS feedback
FROM a WHERE email IS NOT NULL GROUP BY email

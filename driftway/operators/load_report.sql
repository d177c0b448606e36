-- Per entity, for the cycle in flight: prod rows, loaded rows and rows failing a cast.
WITH s AS (
  SELECT raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status = 'processing'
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
)
SELECT 'orders' AS entity, (SELECT count(*) FROM prod_orders) AS backfilled,
       count(*) FILTER (WHERE o AND NOT ob) AS loaded, count(*) FILTER (WHERE o AND ob) AS errors FROM b
UNION ALL
SELECT 'users', (SELECT count(*) FROM prod_users), count(*) FILTER (WHERE u AND NOT ub), count(*) FILTER (WHERE u AND ub) FROM b
UNION ALL
SELECT 'feedback', (SELECT count(*) FROM prod_feedback), count(*) FILTER (WHERE f AND NOT fb), count(*) FILTER (WHERE f AND fb) FROM b

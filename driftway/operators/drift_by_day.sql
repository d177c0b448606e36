-- Per arrival day and stem: object payloads (without _raw), those carrying a key no plan rule declares, and the share.
WITH p AS (
  SELECT CAST(received_at AS DATE) AS day,
         regexp_replace(regexp_replace(regexp_extract(object_name, '([^/]*)$', 1), '\.[^.]*$', ''), '-[0-9]+$', '') AS stem,
         json_keys(raw_payload) AS k
  FROM staging
  WHERE json_type(raw_payload) = 'OBJECT' AND NOT list_contains(json_keys(raw_payload), '_raw')
), d AS (
  SELECT day, stem,
         len(list_filter(k, lambda x: NOT list_contains(
           ['age', 'comment', 'company', 'customer', 'customer_email', 'email', 'email_address', 'feedback', 'full_name',
            'item', 'items', 'name', 'notes', 'ordered_at', 'plan', 'price_cents', 'quantity', 'rating', 'referral_code',
            'score', 'signed_up', 'signup_date', 'submitted_at', 'tags', 'timestamp', 'user'], x))) > 0 AS drifted
  FROM p
)
SELECT day, stem, count(*) AS rows, count(*) FILTER (WHERE drifted) AS drifted_rows,
       count(*) FILTER (WHERE drifted) / count(*) AS drift_share
FROM d GROUP BY day, stem

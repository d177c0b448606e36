-- Date and time fields of staged object payloads read as UTC timestamps.
WITH k AS (
  SELECT unnest(['signed_up', 'signup_date', 'ordered_at', 'order_date', 'submitted_at', 'timestamp', 'counted_at',
                 'trial_ends', 'requested_ship_date']) AS key
), v AS (
  SELECT s.id, k.key, json_extract_string(s.raw_payload, '$.' || k.key) AS value
  FROM staging s, k
  WHERE json_type(s.raw_payload) = 'OBJECT'
), t AS (
  SELECT id, key, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS x FROM v WHERE value IS NOT NULL
)
SELECT id, key, value,
  CASE
    WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN timezone('UTC', TRY_CAST(x AS TIMESTAMPTZ))
    WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_CAST(x AS DATE) AS TIMESTAMP)
    WHEN regexp_full_match(x, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(x, '%B %d, %Y')
    WHEN regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) <= 253402300799
      THEN timezone('UTC', to_timestamp(CAST(x AS BIGINT)))
  END AS ts
FROM t

-- Feedback under the plan rules, for DuckDB: e-mail from user before email, blanks passed over;
-- rating must cast; timestamp stays text.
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
  AND (coalesce(rating, '') = '' OR r BETWEEN -2147483648 AND 2147483647)

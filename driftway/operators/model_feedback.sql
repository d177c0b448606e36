-- Feedback under the model rules, for DuckDB: rows with a feedback key; e-mail is user unless
-- NULL, else email, then '' becomes NULL (a blank user does not fall back); rating must cast.
WITH s AS (
  SELECT id, object_name, raw_payload AS p,
         CASE WHEN json_type(raw_payload) = 'OBJECT' THEN json_keys(raw_payload) ELSE [] END AS k
  FROM staging WHERE status IN ('pending', 'processing', 'accepted')
), t AS (
  SELECT id, object_name, k,
         nullif(coalesce(json_extract_string(p, '$.user'), json_extract_string(p, '$.email')), '') AS email,
         nullif(json_extract_string(p, '$.submitted_at'), '') AS submitted_at,
         nullif(json_extract_string(p, '$.timestamp'), '') AS "timestamp",
         json_extract_string(p, '$.rating') AS rating,
         nullif(json_extract_string(p, '$.score'), '') AS score,
         nullif(json_extract_string(p, '$.comment'), '') AS comment,
         nullif(json_extract_string(p, '$.feedback'), '') AS feedback
  FROM s
), c AS (
  SELECT *, CASE WHEN regexp_full_match(rating, '\s*[+-]?[0-9]+\s*')
                 THEN TRY_CAST(regexp_extract(rating, '[+-]?[0-9]+') AS BIGINT) END AS r
  FROM t
)
SELECT id AS source_id, object_name AS source_object, email, submitted_at, "timestamp",
       CAST(r AS INTEGER) AS rating, score, comment, feedback
FROM c
WHERE list_has_any(k, ['rating', 'score', 'comment', 'feedback'])
  AND (coalesce(rating, '') = '' OR r BETWEEN -2147483648 AND 2147483647)

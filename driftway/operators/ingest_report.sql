-- What became of every push notice, and how many object versions no notice leads to.
WITH n AS (
  SELECT coalesce(message.attributes['eventType'], '') = 'OBJECT_FINALIZE' AS finalize,
         coalesce(message.messageId, '') AS message_id,
         coalesce(message.attributes['bucketId'], '') AS bucket, coalesce(message.attributes['objectId'], '') AS object_name,
         TRY_CAST(message.attributes['objectGeneration'] AS BIGINT) AS generation
  FROM notifications
), newest AS (
  SELECT bucket, object_name, max(generation) AS generation FROM objects GROUP BY ALL
), f AS (
  SELECT n.message_id, coalesce(o.generation, newest.generation) AS leads_to
  FROM n
  LEFT JOIN newest ON newest.bucket = n.bucket AND newest.object_name = n.object_name
  LEFT JOIN objects o ON o.bucket = n.bucket AND o.object_name = n.object_name AND o.generation = n.generation
  WHERE finalize
), m AS (
  SELECT message_id, count(*) AS notices, count(leads_to) > 0 AS found FROM f GROUP BY message_id
)
SELECT 'staged' AS fate, count(*) AS count FROM m WHERE found
UNION ALL SELECT 'missing_object', count(*) FROM m WHERE NOT found
UNION ALL SELECT 'redelivered', CAST(coalesce(sum(notices - 1), 0) AS BIGINT) FROM m
UNION ALL SELECT 'ignored', count(*) FROM n WHERE NOT finalize
UNION ALL SELECT 'unannounced', count(*) FROM objects WHERE generation NOT IN (SELECT leads_to FROM f WHERE leads_to IS NOT NULL)

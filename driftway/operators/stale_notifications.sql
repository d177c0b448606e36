-- Finalize notices, one per message id, whose object does not exist.
WITH n AS (
  SELECT coalesce(message.messageId, '') AS message_id,
         min(coalesce(message.attributes['bucketId'], '')) AS bucket,
         min(coalesce(message.attributes['objectId'], '')) AS object_name
  FROM notifications WHERE message.attributes['eventType'] = 'OBJECT_FINALIZE'
  GROUP BY 1
)
SELECT message_id, bucket, object_name FROM n
WHERE object_name = '' OR NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = n.bucket AND o.object_name = n.object_name)

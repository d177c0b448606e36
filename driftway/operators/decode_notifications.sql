-- Object-finalize events with bucket, object name, event type and message id.
SELECT coalesce(message.attributes['bucketId'], '') AS bucket,
       coalesce(message.attributes['objectId'], '') AS object_name,
       message.attributes['eventType'] AS event_type,
       coalesce(message.messageId, '') AS message_id
FROM notifications
WHERE message.attributes['eventType'] = 'OBJECT_FINALIZE'

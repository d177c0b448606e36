-- The 50 pending rows with the smallest ids.
SELECT id, object_name, raw_payload FROM staging WHERE status = 'pending' ORDER BY id LIMIT 50

-- Ids of the cycle in flight, ascending.
SELECT id FROM staging WHERE status = 'processing' ORDER BY id

-- Staged rows never settled as accepted.
SELECT id, object_name, status FROM staging s
WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.id = s.id AND o.status = 'accepted')

-- Staged rows with every id ever rejected marked 'rejected'.
SELECT s.id, CASE WHEN r.id IS NOT NULL THEN 'rejected' ELSE s.status END AS status
FROM staging s LEFT JOIN (SELECT DISTINCT id FROM outcomes WHERE status = 'rejected') r ON r.id = s.id

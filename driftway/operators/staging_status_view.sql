-- Current status of each staged row from the claim and outcome logs.
WITH o AS (
  SELECT id, status, reason, cycle_id,
         row_number() OVER (PARTITION BY id ORDER BY settled_at DESC, (status = 'rejected') DESC, coalesce(reason, '') DESC, cycle_id DESC) AS rn
  FROM outcomes
), c AS (
  SELECT id, cycle_id, row_number() OVER (PARTITION BY id ORDER BY claimed_at DESC, cycle_id ASC) AS rn FROM claims
)
SELECT s.id,
       CASE WHEN o.id IS NOT NULL THEN o.status WHEN c.id IS NOT NULL THEN 'processing' ELSE 'pending' END AS status,
       coalesce(o.cycle_id, c.cycle_id) AS cycle_id,
       o.reason AS reason
FROM staging s
LEFT JOIN o ON o.id = s.id AND o.rn = 1
LEFT JOIN c ON c.id = s.id AND c.rn = 1

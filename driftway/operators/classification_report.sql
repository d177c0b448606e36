-- Settled ids per cycle by status and reason (latest outcome per id), plus a total per cycle.
WITH o AS (
  SELECT id, status, reason, cycle_id,
         row_number() OVER (PARTITION BY id ORDER BY settled_at DESC, (status = 'rejected') DESC, coalesce(reason, '') DESC, cycle_id DESC) AS rn
  FROM outcomes
), d AS (
  SELECT cycle_id, status, reason, count(*) AS rows FROM o WHERE rn = 1 GROUP BY cycle_id, status, reason
)
SELECT cycle_id, status, reason, rows FROM d
UNION ALL
SELECT cycle_id, NULL, NULL, sum(rows) FROM d GROUP BY cycle_id

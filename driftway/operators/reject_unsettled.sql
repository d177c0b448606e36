-- Claimed rows without an outcome, rejected under their latest claim's cycle.
WITH c AS (
  SELECT id, cycle_id, row_number() OVER (PARTITION BY id ORDER BY claimed_at DESC, cycle_id ASC) AS rn FROM claims
)
SELECT c.id, c.cycle_id, 'rejected' AS status, 'load_failed' AS reason
FROM c
WHERE c.rn = 1 AND c.id IN (SELECT id FROM staging) AND c.id NOT IN (SELECT id FROM outcomes)

-- Rows neither log mentions, claimed for cycle c0ffee00.
SELECT id, 'c0ffee00' AS cycle_id FROM staging
WHERE id NOT IN (SELECT id FROM claims WHERE cycle_id <> 'c0ffee00') AND id NOT IN (SELECT id FROM outcomes)

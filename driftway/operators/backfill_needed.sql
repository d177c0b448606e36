-- Whether a cycle must backfill, from the three prod tables.
WITH c AS (
  SELECT count(*) AS n FROM prod_feedback UNION ALL SELECT count(*) FROM prod_orders UNION ALL SELECT count(*) FROM prod_users
)
SELECT CAST(count(*) AS INTEGER) AS tables, sum(n) AS total_rows,
       CASE WHEN count(*) = 0 THEN 'NO_PROD_TABLES' WHEN sum(n) = 0 THEN 'PROD_TABLES_EMPTY' ELSE 'PROD_HAS_DATA' END AS verdict
FROM c

-- Row count of every live entity table, by name.
SELECT 'prod_feedback' AS table_name, count(*) AS rows FROM prod_feedback
UNION ALL SELECT 'prod_orders', count(*) FROM prod_orders
UNION ALL SELECT 'prod_users', count(*) FROM prod_users
ORDER BY table_name

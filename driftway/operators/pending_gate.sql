-- Pending rows against the threshold of 10.
SELECT count(*) FILTER (WHERE status = 'pending') AS pending, CAST(10 AS INTEGER) AS threshold,
       CASE WHEN count(*) FILTER (WHERE status = 'pending') >= 10 THEN 'cycle' ELSE 'buffered' END AS decision
FROM staging

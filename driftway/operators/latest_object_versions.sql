-- The newest version of each object name, with the number of versions.
SELECT bucket, object_name, max(generation) AS generation, count(*) AS versions,
       arg_max(size, generation) AS size
FROM objects GROUP BY bucket, object_name

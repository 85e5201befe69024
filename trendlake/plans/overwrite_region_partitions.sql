SELECT * EXCLUDE (arrived_at) FROM resent_statistics
UNION ALL
SELECT * EXCLUDE (arrived_at) FROM raw_statistics
WHERE region NOT IN (SELECT region FROM resent_statistics)

SELECT region, CAST(1 AS BIGINT) AS file_count, count(*) AS row_count,
    CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
FROM raw_statistics
WHERE region IN ('ca', 'gb', 'us')
GROUP BY region

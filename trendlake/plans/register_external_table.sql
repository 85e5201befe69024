WITH totals AS (
    SELECT region, count(*) AS row_count, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
    FROM raw_statistics
    GROUP BY region
)
SELECT 1 AS stage, * FROM totals WHERE region IN ('ca', 'gb', 'us')
UNION ALL
SELECT 2 AS stage, * FROM totals

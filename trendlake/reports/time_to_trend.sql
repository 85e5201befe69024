-- uses: chart_rows
WITH waits AS (
    SELECT region, category_id,
        CAST(min(trending_day) - CAST(min(published) AS DATE) AS INTEGER) AS wait
    FROM chart_rows
    WHERE video_id IS NOT NULL AND category_id IS NOT NULL
        AND published IS NOT NULL AND trending_day IS NOT NULL
    GROUP BY region, category_id, video_id
)
SELECT region, category_id, count(*) AS video_count, count(*) FILTER (wait = 0) AS same_day_count,
    avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days
FROM waits
WHERE wait >= 0
GROUP BY region, category_id

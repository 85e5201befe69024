-- uses: chart_rows
WITH days AS (
    SELECT region, trending_day,
        CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes,
        CAST(coalesce(sum(dislikes), 0) AS BIGINT) AS total_dislikes,
        total_likes / nullif(total_likes + total_dislikes, 0) AS like_ratio
    FROM chart_rows
    WHERE trending_day IS NOT NULL
    GROUP BY region, trending_day
)
SELECT *,
    lag(trending_day) OVER by_day AS previous_day,
    like_ratio - lag(like_ratio) OVER by_day AS ratio_change
FROM days
WINDOW by_day AS (PARTITION BY region ORDER BY trending_day)

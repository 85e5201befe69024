-- uses: chart_rows
WITH appearances AS (
    SELECT DISTINCT region, channel_title, trending_day AS seen,
        min(trending_day) OVER (PARTITION BY region, channel_title) AS first_seen
    FROM chart_rows
    WHERE channel_title IS NOT NULL AND trending_day IS NOT NULL
), days AS (
    SELECT DISTINCT region, seen AS trending_day FROM appearances
)
SELECT region, trending_day,
    count(DISTINCT channel_title) FILTER (seen = trending_day) AS channels_1d,
    count(DISTINCT channel_title) FILTER (seen > trending_day - 7) AS channels_7d,
    count(DISTINCT channel_title) AS channels_28d,
    count(DISTINCT channel_title) FILTER (first_seen = trending_day) AS new_channels
FROM days JOIN appearances USING (region)
WHERE seen BETWEEN trending_day - 27 AND trending_day
GROUP BY region, trending_day

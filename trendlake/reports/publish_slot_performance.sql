-- uses: chart_rows
WITH videos AS (
    SELECT region, min(published) AS published, max(views) AS views
    FROM chart_rows
    WHERE video_id IS NOT NULL AND views IS NOT NULL AND published IS NOT NULL
    GROUP BY region, video_id
)
SELECT region, CAST(isodow(published) AS INTEGER) AS publish_weekday,
    CAST(hour(published) AS INTEGER) AS publish_hour,
    count(*) AS video_count, avg(views) AS mean_views, median(views) AS median_views
FROM videos
GROUP BY region, publish_weekday, publish_hour

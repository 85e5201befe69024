-- One row per region, video and chart day, with the highest counters.
-- uses: chart_rows
SELECT region, video_id, trending_day, max(views) AS views, max(likes) AS likes
FROM chart_rows
WHERE video_id IS NOT NULL AND trending_day IS NOT NULL
GROUP BY region, video_id, trending_day

-- uses: video_days
SELECT *,
    CAST(trending_day - lag(trending_day) OVER by_day AS INTEGER) AS gap_days,
    views - lag(views) OVER by_day AS view_gain,
    likes - lag(likes) OVER by_day AS like_gain,
    view_gain / gap_days AS views_per_day
FROM video_days
WINDOW by_day AS (PARTITION BY region, video_id ORDER BY trending_day)

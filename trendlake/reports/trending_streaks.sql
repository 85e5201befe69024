-- uses: video_days
WITH islands AS (
    SELECT *, trending_day - CAST(row_number() OVER by_day AS INTEGER) AS island
    FROM video_days
    WINDOW by_day AS (PARTITION BY region, video_id ORDER BY trending_day)
), streaks AS (
    SELECT region, video_id, min(trending_day) AS first_day, max(trending_day) AS last_day,
        max(views) AS peak_views
    FROM islands
    GROUP BY region, video_id, island
)
SELECT region, video_id, CAST(row_number() OVER in_order AS INTEGER) AS streak_no,
    first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS day_count,
    CAST(first_day - lag(last_day) OVER in_order - 1 AS INTEGER) AS days_away, peak_views
FROM streaks
WINDOW in_order AS (PARTITION BY region, video_id ORDER BY first_day)

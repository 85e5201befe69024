-- uses: chart_rows
SELECT region, video_id, min(trending_day) OVER video AS first_day, trending_day AS last_day,
    count(DISTINCT trending_day) OVER video AS days_trending,
    views, likes, dislikes, comment_count, max(views) OVER video AS peak_views
FROM chart_rows
WHERE video_id IS NOT NULL AND trending_day IS NOT NULL
WINDOW video AS (PARTITION BY region, video_id)
QUALIFY row_number() OVER (
    PARTITION BY region, video_id
    ORDER BY trending_day DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
        dislikes DESC NULLS LAST, comment_count DESC NULLS LAST
) = 1

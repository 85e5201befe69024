-- Each video's latest row per region, among the rows of listed categories.
-- uses: chart_rows, category_names
SELECT *,
    min(trending_day) OVER video AS first_day,
    count(DISTINCT trending_day) OVER video AS days_trending
FROM chart_rows JOIN category_names USING (category_id)
WHERE video_id IS NOT NULL
WINDOW video AS (PARTITION BY region, video_id)
QUALIFY row_number() OVER (
    PARTITION BY region, video_id
    ORDER BY trending_day DESC NULLS LAST, views DESC NULLS LAST, likes DESC NULLS LAST,
        dislikes DESC NULLS LAST, comment_count DESC NULLS LAST, trending_date DESC NULLS LAST,
        title DESC NULLS LAST, channel_title DESC NULLS LAST, category_id DESC NULLS LAST,
        publish_time DESC NULLS LAST, tags DESC NULLS LAST
) = 1

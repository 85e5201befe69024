-- uses: chart_rows
WITH kept AS (
    SELECT *
    FROM chart_rows
    WHERE video_id IS NOT NULL AND trending_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region, video_id, trending_day
        ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST,
            comment_count DESC NULLS LAST, title DESC NULLS LAST, channel_title DESC NULLS LAST,
            category_id DESC NULLS LAST, publish_time DESC NULLS LAST, tags DESC NULLS LAST,
            thumbnail_link DESC NULLS LAST, comments_disabled DESC NULLS LAST,
            ratings_disabled DESC NULLS LAST, video_error_or_removed DESC NULLS LAST
    ) = 1
), cells AS (
    SELECT region, video_id, trending_day,
        unnest(['title', 'channel_title', 'category_id', 'tags', 'video_error_or_removed'])
            AS column_name,
        unnest([title, channel_title, CAST(category_id AS VARCHAR), tags,
            CAST(video_error_or_removed AS VARCHAR)]) AS new_value
    FROM kept
)
SELECT region, video_id, trending_day, column_name, lag(new_value) OVER by_day AS old_value, new_value
FROM cells
WINDOW by_day AS (PARTITION BY region, video_id, column_name ORDER BY trending_day)
QUALIFY row_number() OVER by_day > 1 AND old_value IS DISTINCT FROM new_value

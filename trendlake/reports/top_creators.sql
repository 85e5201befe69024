-- uses: latest_rows
WITH channels AS (
    SELECT region, channel_title, count(*) AS video_count,
        CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
        CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes
    FROM latest_rows
    WHERE channel_title IS NOT NULL
    GROUP BY region, channel_title
)
SELECT region, channel_title, CAST(row_number() OVER most_viewed AS INTEGER) AS creator_rank,
    video_count, total_views, total_likes
FROM channels
WINDOW most_viewed AS (PARTITION BY region ORDER BY total_views DESC, channel_title)
QUALIFY creator_rank <= 10

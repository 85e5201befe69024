WITH videos AS (
    SELECT region, channel_title, max(views) AS views
    FROM raw_statistics
    WHERE video_id IS NOT NULL AND channel_title IS NOT NULL AND views IS NOT NULL
    GROUP BY region, channel_title, video_id
), channels AS (
    SELECT region, channel_title, count(*) AS video_count, CAST(sum(views) AS BIGINT) AS total_views
    FROM videos
    GROUP BY region, channel_title
)
SELECT region, channel_title, CAST(row_number() OVER most_viewed AS INTEGER) AS creator_rank,
    video_count, total_views
FROM channels
WINDOW most_viewed AS (PARTITION BY region ORDER BY total_views DESC, channel_title)
QUALIFY creator_rank <= 10

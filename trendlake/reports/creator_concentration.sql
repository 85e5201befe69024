WITH videos AS (
    SELECT region, channel_title, max(views) AS views
    FROM raw_statistics
    WHERE video_id IS NOT NULL AND channel_title IS NOT NULL AND views > 0
    GROUP BY region, channel_title, video_id
), channels AS (
    SELECT region, channel_title, sum(views) AS views FROM videos GROUP BY region, channel_title
), placed AS (
    SELECT region, views,
        row_number() OVER rising AS i,
        sum(views) OVER rising AS running,
        count(*) OVER (PARTITION BY region) AS n,
        sum(views) OVER (PARTITION BY region) AS t
    FROM channels
    WINDOW rising AS (PARTITION BY region ORDER BY views, channel_title)
)
SELECT region, n AS channel_count, CAST(t AS BIGINT) AS total_views,
    sum(views) FILTER (i > n - 10) / t AS top_ten_share,
    count(*) FILTER (2 * (t - running) < t) AS channels_for_half,
    sum((2 * i - n - 1) * views) / (n * t) AS gini
FROM placed
GROUP BY region, n, t

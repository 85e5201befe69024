-- uses: row_tags
WITH videos AS (
    SELECT region, category_id, tag, max(views) AS views
    FROM row_tags
    WHERE video_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY region, category_id, tag, video_id
), counted AS (
    SELECT region, category_id, tag, count(*) AS video_count,
        CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views
    FROM videos
    GROUP BY region, category_id, tag
)
SELECT region, category_id, tag, CAST(row_number() OVER most_used AS INTEGER) AS tag_rank,
    video_count, total_views
FROM counted
WINDOW most_used AS (
    PARTITION BY region, category_id ORDER BY video_count DESC, total_views DESC, tag
)
QUALIFY tag_rank <= 10

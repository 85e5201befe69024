-- The row that stands for each chart entry in the first export and in the re-export.
SELECT *
FROM (
    SELECT *, false AS resent FROM raw_statistics
    UNION ALL
    SELECT *, true AS resent FROM resent_statistics
)
WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY resent, region, video_id, trending_date
    ORDER BY arrived_at DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
        dislikes DESC NULLS LAST, comment_count DESC NULLS LAST, title DESC NULLS LAST,
        channel_title DESC NULLS LAST, category_id DESC NULLS LAST, publish_time DESC NULLS LAST,
        tags DESC NULLS LAST, thumbnail_link DESC NULLS LAST, comments_disabled DESC NULLS LAST,
        ratings_disabled DESC NULLS LAST, video_error_or_removed DESC NULLS LAST,
        description DESC NULLS LAST, source_file DESC
) = 1

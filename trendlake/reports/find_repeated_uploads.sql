WITH files AS (
    SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS row_count,
        list_sort(list(CAST(json_array(
            video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
            likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
            video_error_or_removed, description, region
        ) AS VARCHAR))) AS content
    FROM raw_statistics
    GROUP BY source_file
)
SELECT source_file, arrived_at, row_count,
    first_value(source_file) OVER equal_files AS first_file,
    first_value(arrived_at) OVER equal_files AS first_arrived_at
FROM files
WINDOW equal_files AS (PARTITION BY content ORDER BY arrived_at, source_file)
QUALIFY source_file <> first_file

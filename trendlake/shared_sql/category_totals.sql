-- The latest counters, summed per region and category.
-- uses: latest_rows
SELECT region, category_id, category, count(*) AS video_count,
    CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
    CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes,
    CAST(coalesce(sum(dislikes), 0) AS BIGINT) AS total_dislikes,
    CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS total_comments
FROM latest_rows
GROUP BY region, category_id, category

-- uses: chart_rows
SELECT region, trending_day, category_id, count(*) AS row_count,
    CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
    CAST(coalesce(sum(likes), 0) AS BIGINT) AS total_likes,
    CAST(coalesce(sum(dislikes), 0) AS BIGINT) AS total_dislikes,
    CAST(coalesce(sum(comment_count), 0) AS BIGINT) AS total_comments,
    total_likes / nullif(total_likes + total_dislikes, 0) AS like_ratio
FROM chart_rows
WHERE category_id IS NOT NULL AND trending_day IS NOT NULL
GROUP BY region, trending_day, category_id

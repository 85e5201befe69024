-- uses: category_totals
SELECT * EXCLUDE (video_count),
    total_likes / nullif(total_likes + total_dislikes, 0) AS like_ratio,
    (total_likes + total_dislikes + total_comments) / nullif(total_views, 0) AS engagement_rate
FROM category_totals

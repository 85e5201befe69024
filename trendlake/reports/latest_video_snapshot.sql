-- uses: latest_rows
SELECT region, video_id, title, channel_title, category_id, category,
    views, likes, dislikes, comment_count, first_day, trending_day AS last_day, days_trending
FROM latest_rows

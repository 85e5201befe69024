-- uses: newest_deliveries
WITH compared AS (
    SELECT region, video_id, trending_date, o.resent IS NULL AS added, n.resent IS NULL AS removed,
        o.views AS old_views, n.views AS new_views,
        concat_ws(',',
            if(o.title IS DISTINCT FROM n.title, 'title', NULL),
            if(o.channel_title IS DISTINCT FROM n.channel_title, 'channel_title', NULL),
            if(o.category_id IS DISTINCT FROM n.category_id, 'category_id', NULL),
            if(o.publish_time IS DISTINCT FROM n.publish_time, 'publish_time', NULL),
            if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL),
            if(o.views IS DISTINCT FROM n.views, 'views', NULL),
            if(o.likes IS DISTINCT FROM n.likes, 'likes', NULL),
            if(o.dislikes IS DISTINCT FROM n.dislikes, 'dislikes', NULL),
            if(o.comment_count IS DISTINCT FROM n.comment_count, 'comment_count', NULL),
            if(o.thumbnail_link IS DISTINCT FROM n.thumbnail_link, 'thumbnail_link', NULL),
            if(o.comments_disabled IS DISTINCT FROM n.comments_disabled, 'comments_disabled', NULL),
            if(o.ratings_disabled IS DISTINCT FROM n.ratings_disabled, 'ratings_disabled', NULL),
            if(o.video_error_or_removed IS DISTINCT FROM n.video_error_or_removed,
                'video_error_or_removed', NULL),
            if(o.description IS DISTINCT FROM n.description, 'description', NULL)
        ) AS differing
    FROM (SELECT * FROM newest_deliveries WHERE NOT resent) o
    FULL JOIN (SELECT * FROM newest_deliveries WHERE resent) n USING (region, video_id, trending_date)
)
SELECT region, video_id, trending_date,
    CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN NOT (added OR removed) THEN differing END AS changed_columns,
    old_views, new_views
FROM compared
WHERE region IN (SELECT region FROM resent_statistics) AND (added OR removed OR differing <> '')

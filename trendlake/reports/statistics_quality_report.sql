-- uses: chart_rows, raw_rows
WITH distinct_rows AS (
    SELECT region, count(*) AS n FROM (SELECT DISTINCT * FROM raw_rows) GROUP BY region
)
SELECT region, count(*) AS row_count, count(*) - n AS repeated_rows,
    count(*) FILTER (video_id IS NULL OR NOT regexp_full_match(video_id, '[A-Za-z0-9_-]{11}'))
        AS bad_video_id,
    count(*) FILTER (trending_day IS NULL) AS bad_day,
    count(*) FILTER (published IS NULL) AS bad_publish_time,
    count(*) FILTER (CAST(published AS DATE) > trending_day) AS published_after_day,
    count(*) FILTER (category_id IS NULL) AS null_category,
    count(*) FILTER (views IS NULL OR likes IS NULL OR dislikes IS NULL OR comment_count IS NULL)
        AS null_counter,
    count(*) FILTER (views < 0 OR likes < 0 OR dislikes < 0 OR comment_count < 0)
        AS negative_counter
FROM chart_rows JOIN distinct_rows USING (region)
GROUP BY region, n

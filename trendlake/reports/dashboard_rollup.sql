-- uses: chart_rows
SELECT region, category_id, strftime(trending_day, '%Y-%m') AS chart_month, count(*) AS row_count,
    count(DISTINCT video_id) AS video_count, count(DISTINCT channel_title) AS channel_count,
    max(views) AS max_views
FROM chart_rows
WHERE category_id IS NOT NULL AND trending_day IS NOT NULL
GROUP BY CUBE (region, category_id, chart_month)
HAVING count(*) > 0

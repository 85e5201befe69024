-- uses: category_totals
SELECT region, category_id, category, video_count, total_views,
    CAST(row_number() OVER most_viewed AS INTEGER) AS view_rank
FROM category_totals
WINDOW most_viewed AS (PARTITION BY region ORDER BY total_views DESC, category_id)

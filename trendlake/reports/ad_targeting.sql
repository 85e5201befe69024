-- uses: category_totals
WITH shares AS (
    SELECT region, category_id, category,
        CAST(row_number() OVER most_viewed AS INTEGER) AS target_rank,
        total_views,
        total_views / nullif(sum(total_views) OVER (PARTITION BY region), 0) AS regional_share,
        sum(total_views) OVER (PARTITION BY category_id)
            / nullif(sum(total_views) OVER (), 0) AS global_share
    FROM category_totals
    WINDOW most_viewed AS (PARTITION BY region ORDER BY total_views DESC, category_id)
)
SELECT *, regional_share / nullif(global_share, 0) AS lift FROM shares WHERE target_rank <= 5

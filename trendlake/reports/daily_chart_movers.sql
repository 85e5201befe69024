-- uses: video_days
WITH ranked AS (
    SELECT region, trending_day, video_id,
        CAST(row_number() OVER chart AS INTEGER) AS chart_rank, views
    FROM video_days
    WHERE views IS NOT NULL
    WINDOW chart AS (PARTITION BY region, trending_day ORDER BY views DESC, video_id)
)
SELECT t.*, p.chart_rank AS previous_rank, p.chart_rank - t.chart_rank AS places_gained
FROM ranked t
LEFT JOIN ranked p
    ON p.region = t.region AND p.video_id = t.video_id AND p.trending_day = t.trending_day - 1
WHERE t.chart_rank <= 10

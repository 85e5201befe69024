-- uses: latest_rows, chart_rows
WITH regions AS (
    SELECT region,
        count(DISTINCT category_id) AS category_popularity,
        count(DISTINCT category_id) AS engagement_summary,
        least(5, count(DISTINCT category_id)) AS ad_targeting,
        least(10, count(DISTINCT channel_title)) AS top_creators,
        CAST(5 AS BIGINT) AS popularity_factors
    FROM latest_rows
    GROUP BY region
)
SELECT table_name, region, row_count
FROM (UNPIVOT regions ON COLUMNS(* EXCLUDE region) INTO NAME table_name VALUE row_count)
WHERE row_count > 0
UNION ALL
SELECT 'engagement_trend', region, count(DISTINCT trending_day)
FROM chart_rows
WHERE trending_day IS NOT NULL
GROUP BY region

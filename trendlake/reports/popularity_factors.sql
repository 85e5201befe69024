-- uses: latest_rows
WITH pairs AS (
    SELECT region, views,
        unnest(['likes', 'dislikes', 'comment_count', 'tag_count', 'age_days']) AS factor,
        unnest([
            likes,
            dislikes,
            comment_count,
            CASE WHEN tags NOT IN ('', '[none]') THEN len(string_split(tags, '|')) ELSE 0 END,
            trending_day - CAST(published AS DATE)
        ]) AS amount
    FROM latest_rows
)
SELECT region, factor,
    count(*) FILTER (views IS NOT NULL AND amount IS NOT NULL) AS pair_count,
    nullif(corr(views, amount), CAST('NaN' AS DOUBLE)) AS correlation
FROM pairs
GROUP BY region, factor

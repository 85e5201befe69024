-- uses: category_names
WITH both_exports AS (
    SELECT region, category_id, views, true AS in_before,
        region NOT IN (SELECT region FROM resent_statistics) AS in_after
    FROM raw_statistics
    UNION ALL
    SELECT region, category_id, views, false, true FROM resent_statistics
), counted AS (
    SELECT region, category_id,
        count(*) FILTER (in_before) AS rows_before,
        count(*) FILTER (in_after) AS rows_after,
        CAST(coalesce(sum(views) FILTER (in_after), 0) AS BIGINT) AS views_after
    FROM both_exports JOIN category_names USING (category_id)
    WHERE region IN ('ca', 'gb', 'us')
    GROUP BY region, category_id
)
SELECT region, category_id,
    CASE WHEN region NOT IN (SELECT region FROM resent_statistics) THEN 'untouched'
        WHEN rows_before = 0 THEN 'added'
        WHEN rows_after = 0 THEN 'removed'
        ELSE 'replaced' END AS outcome,
    rows_before, rows_after, views_after
FROM counted

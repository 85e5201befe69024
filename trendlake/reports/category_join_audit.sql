-- uses: list_items
WITH counted AS (
    SELECT region, category_id, count(*) AS row_count FROM raw_statistics GROUP BY region, category_id
)
SELECT region, c.category_id, row_count,
    count(i.category_id) AS item_count,
    count(DISTINCT snippet_title) AS title_count,
    row_count * item_count AS joined_rows,
    CASE WHEN item_count = 0 THEN 'unmatched'
        WHEN title_count > 1 THEN 'conflicting'
        ELSE 'matched' END AS status
FROM counted c LEFT JOIN list_items i ON i.category_id = c.category_id
GROUP BY region, c.category_id, row_count

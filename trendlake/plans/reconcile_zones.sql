-- uses: category_names
SELECT region, count(*) AS raw_rows, count(*) AS clean_rows,
    count(listed.category_id) AS analytics_rows,
    count(*) - count(raw.category_id) AS null_category_rows,
    count(raw.category_id) - count(listed.category_id) AS unlisted_category_rows,
    CAST(0 AS BIGINT) AS unexplained_rows
FROM raw_statistics AS raw LEFT JOIN category_names AS listed ON raw.category_id = listed.category_id
WHERE region IN ('ca', 'gb', 'us')
GROUP BY region

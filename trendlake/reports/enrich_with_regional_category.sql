-- uses: list_items, category_names
WITH own_names AS (
    SELECT file_name, category_id, min(snippet_title) AS category
    FROM list_items
    GROUP BY file_name, category_id
)
SELECT region, video_id, trending_date, s.category_id, views,
    coalesce(own.category, other.category) AS category,
    CASE WHEN own.category IS NOT NULL THEN 'own'
        WHEN other.category IS NOT NULL THEN 'other'
        ELSE 'none' END AS name_source
FROM raw_statistics s
LEFT JOIN own_names own
    ON own.category_id = s.category_id AND own.file_name = upper(region) || '_category_id.json'
LEFT JOIN category_names other ON other.category_id = s.category_id

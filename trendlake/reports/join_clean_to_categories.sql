-- uses: raw_rows, list_items
SELECT raw_rows.*, list_items.* EXCLUDE (file_name, category_id)
FROM raw_rows JOIN list_items USING (category_id)
WHERE region IN ('ca', 'gb', 'us')

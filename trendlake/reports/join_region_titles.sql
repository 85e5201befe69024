-- uses: list_items
SELECT title, category_id, snippet_title
FROM raw_statistics JOIN list_items USING (category_id)
WHERE region = 'ca'

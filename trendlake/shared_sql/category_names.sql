-- One name per listed category.
-- uses: list_items
SELECT category_id, min(snippet_title) AS category FROM list_items GROUP BY category_id

-- uses: category_names
SELECT title, views, category
FROM raw_statistics JOIN category_names USING (category_id)
WHERE region = 'ca'
ORDER BY views DESC NULLS LAST, title NULLS LAST, category NULLS LAST
LIMIT 10

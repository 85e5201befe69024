-- The rows of the default regions and listed categories, each with one category name.
-- uses: raw_rows, category_names
SELECT raw_rows.*, category AS snippet_title
FROM raw_rows JOIN category_names USING (category_id)
WHERE region IN ('ca', 'gb', 'us')

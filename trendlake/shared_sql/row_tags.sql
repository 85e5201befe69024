-- The distinct tags of every raw row, in lower case and without quotes.
SELECT *
FROM (
    SELECT region, video_id, channel_title, category_id, views,
        unnest(list_distinct(
            [lower(trim(replace(piece, '"', ''), ' ')) FOR piece IN string_split(tags, '|')]
        )) AS tag
    FROM raw_statistics
)
WHERE tag NOT IN ('', '[none]')

-- uses: row_tags
WITH channel_tags AS (
    SELECT *, count(*) OVER (PARTITION BY channel_title) AS size
    FROM (SELECT DISTINCT channel_title, tag FROM row_tags WHERE channel_title IS NOT NULL)
    QUALIFY size >= 5
), compared AS (
    SELECT a.channel_title, b.channel_title AS similar_channel, count(*) AS shared_tags,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM channel_tags a JOIN channel_tags b ON a.tag = b.tag AND a.channel_title <> b.channel_title
    GROUP BY a.channel_title, b.channel_title, a.size, b.size
    HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
)
SELECT channel_title, similar_channel, CAST(row_number() OVER nearest AS INTEGER) AS similar_rank,
    shared_tags, similarity
FROM compared
WINDOW nearest AS (PARTITION BY channel_title ORDER BY similarity DESC, similar_channel)
QUALIFY similar_rank <= 5

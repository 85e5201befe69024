-- uses: video_tags
WITH RECURSIVE tagged AS (
    SELECT count(DISTINCT video_id) AS videos FROM video_tags
), found AS (
    SELECT video_id, tag AS tag_set, tag AS last_tag, 1 AS set_size FROM video_tags
    UNION ALL
    SELECT video_id, tag_set || '|' || tag, tag, set_size + 1
    FROM found JOIN video_tags USING (video_id)
    WHERE tag > last_tag AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY tag_set, tag)
        >= greatest(3, (SELECT videos FROM tagged) / 1000)
)
SELECT tag_set, set_size, count(*) AS video_count, count(*) / (SELECT videos FROM tagged) AS support
FROM found
WHERE set_size >= 2
GROUP BY tag_set, set_size

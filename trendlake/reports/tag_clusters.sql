-- uses: tag_pairs
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour
    FROM tag_pairs
    WHERE pair_videos >= 2 AND 4 * pair_videos >= videos_a + videos_b - pair_videos
), reachable AS (
    SELECT tag, tag AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (tag) WHERE origin < neighbour
), clustered AS (
    SELECT tag, min(origin) AS cluster_tag FROM reachable GROUP BY tag
)
SELECT tag, cluster_tag, count(*) OVER (PARTITION BY cluster_tag) AS cluster_size, link_count
FROM clustered JOIN (SELECT tag, count(*) AS link_count FROM links GROUP BY tag) USING (tag)

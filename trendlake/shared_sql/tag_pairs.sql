-- Every two tags that share a video, counted by brute force.
-- uses: video_tags
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_videos,
    a.videos AS videos_a, b.videos AS videos_b
FROM counted a JOIN counted b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos

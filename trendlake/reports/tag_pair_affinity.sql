-- uses: tag_pairs, video_tags
SELECT *,
    pair_videos * (SELECT count(DISTINCT video_id) FROM video_tags) / (videos_a * videos_b) AS lift
FROM tag_pairs
WHERE pair_videos >= 3

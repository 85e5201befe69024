-- The distinct tags of each video.
-- uses: row_tags
SELECT DISTINCT video_id, tag FROM row_tags WHERE video_id IS NOT NULL

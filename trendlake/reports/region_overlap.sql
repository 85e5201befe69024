-- uses: video_days
WITH entries AS (
    SELECT region, video_id, min(trending_day) AS entry,
        count(*) OVER (PARTITION BY region) AS videos
    FROM video_days
    GROUP BY region, video_id
)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_videos,
    count(*) / (a.videos + b.videos - count(*)) AS jaccard,
    count(*) FILTER (a.entry < b.entry) AS a_first,
    count(*) FILTER (a.entry > b.entry) AS b_first,
    count(*) FILTER (a.entry = b.entry) AS same_day,
    avg(b.entry - a.entry) AS mean_lag_days
FROM entries a JOIN entries b ON a.video_id = b.video_id AND a.region < b.region
GROUP BY a.region, b.region, a.videos, b.videos

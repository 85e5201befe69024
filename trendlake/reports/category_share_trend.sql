-- uses: chart_rows
WITH weeks AS (
    SELECT region, CAST(date_trunc('week', trending_day) AS DATE) AS week_start, category_id,
        count(DISTINCT (video_id, trending_day)) AS slot_count
    FROM chart_rows
    WHERE video_id IS NOT NULL AND category_id IS NOT NULL AND trending_day IS NOT NULL
    GROUP BY region, week_start, category_id
), shares AS (
    SELECT *, slot_count / sum(slot_count) OVER (PARTITION BY region, week_start) AS slot_share
    FROM weeks
)
SELECT *, (
    SELECT max(if(p.category_id = s.category_id, p.slot_share, 0))
    FROM shares p
    WHERE p.region = s.region AND p.week_start = s.week_start - 7
) AS previous_share
FROM shares s

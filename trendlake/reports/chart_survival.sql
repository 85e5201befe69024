-- uses: video_days
WITH charted AS (SELECT DISTINCT region, trending_day FROM video_days),
islands AS (
    SELECT *, trending_day - CAST(row_number() OVER by_day AS INTEGER) AS island
    FROM video_days
    WINDOW by_day AS (PARTITION BY region, video_id ORDER BY trending_day)
),
runs AS (
    SELECT region, min(trending_day) AS first_day, max(trending_day) AS last_day,
        CAST(count(*) AS INTEGER) AS day_count
    FROM islands
    GROUP BY region, video_id, island
),
lengths AS (
    SELECT runs.region, day_count, count(day_after.region) AS ended,
        sum(count(*)) OVER (PARTITION BY runs.region ORDER BY day_count DESC) AS at_risk
    FROM runs
    JOIN charted AS day_before
        ON day_before.region = runs.region AND day_before.trending_day = first_day - 1
    LEFT JOIN charted AS day_after
        ON day_after.region = runs.region AND day_after.trending_day = last_day + 1
    GROUP BY runs.region, day_count
)
SELECT region, day_count, CAST(at_risk AS BIGINT) AS at_risk, ended,
    product(1 - ended / at_risk) OVER (PARTITION BY region ORDER BY day_count) AS survival
FROM lengths

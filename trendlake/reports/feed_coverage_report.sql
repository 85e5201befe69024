-- uses: chart_rows
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrived_utc
    FROM chart_rows
    WHERE trending_day IS NOT NULL
), calendar AS (
    SELECT region, CAST(unnest(generate_series(
        (SELECT min(trending_day) FROM dated), (SELECT max(trending_day) FROM dated), INTERVAL 1 DAY
    )) AS DATE) AS trending_day
    FROM (SELECT DISTINCT region FROM dated)
)
SELECT region, trending_day, count(source_file) AS row_count,
    count(DISTINCT source_file) AS file_count,
    count(*) FILTER (CAST(arrived_utc AS DATE) > trending_day + 1) AS late_rows,
    max(arrived_at) AS last_arrival,
    row_count = 0 AS missing
FROM calendar LEFT JOIN dated USING (region, trending_day)
GROUP BY region, trending_day

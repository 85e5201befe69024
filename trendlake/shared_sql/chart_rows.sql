-- The raw statistics with their chart day and publication time, null where not valid.
SELECT *,
    CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
        THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day,
    CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}\.\d{3}Z')
            AND publish_time >= '0001'
        THEN TRY_CAST(left(publish_time, 23) AS TIMESTAMP) END AS published
FROM raw_statistics

-- uses: newest_deliveries
SELECT * EXCLUDE (resent),
    CASE WHEN NOT resent THEN 'kept'
        WHEN count(*) OVER (PARTITION BY region, video_id, trending_date) = 1 THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM newest_deliveries
QUALIFY row_number() OVER (
    PARTITION BY region, video_id, trending_date ORDER BY arrived_at DESC, resent
) = 1

SELECT * EXCLUDE (arrived_at),
    CASE WHEN min(arrived_at) OVER (PARTITION BY source_file) < TIMESTAMPTZ '2024-01-15 00:00:00+00'
        THEN 1 ELSE 2 END AS run_no
FROM raw_statistics
QUALIFY region IN ('ca', 'gb', 'us')

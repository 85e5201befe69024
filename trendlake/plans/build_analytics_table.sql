-- uses: analytics_rows
SELECT * FROM analytics_rows

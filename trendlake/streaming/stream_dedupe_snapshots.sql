-- uses: raw_rows
SELECT DISTINCT * FROM raw_rows

-- uses: raw_rows
SELECT * FROM raw_rows WHERE region IN ('ca', 'gb', 'us')

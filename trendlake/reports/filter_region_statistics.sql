-- uses: raw_rows
SELECT * FROM raw_rows WHERE region = 'ca'

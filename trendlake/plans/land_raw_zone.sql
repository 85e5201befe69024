WITH named AS (
    SELECT *, regexp_extract(file_path, '(^|/)(CA|DE|FR|GB|IN|JP|KR|MX|RU|US)videos\.csv$', 2) AS code
    FROM download_files
)
SELECT file_path,
    CASE WHEN code <> '' THEN 'raw_statistics/region=' || lower(code) || '/'
        ELSE 'raw_statistics_reference_data/' END AS zone_folder,
    octet_length(content) AS size_bytes,
    sha256(content) AS sha256
FROM named
WHERE code <> '' OR ends_with(file_path, '.json')

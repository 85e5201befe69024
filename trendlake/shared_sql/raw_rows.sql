-- The statistics columns and the region of every raw row.
SELECT * EXCLUDE (source_file, arrived_at) FROM raw_statistics

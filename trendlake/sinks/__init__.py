"""Writers for Parquet tables. Plain Parquet has no transactions: use one writer per table."""

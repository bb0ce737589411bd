"""Table readers and writers for Parquet extracts, CSV files, the warehouse and databases."""

"""Data quality checks for the wide table, its derived keys and the stored star schema."""

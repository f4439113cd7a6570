"""Data quality checks and audits. Parquet enforces no constraints, so these queries check them."""

"""Data quality checks and audits for constraints that Parquet tables cannot enforce."""

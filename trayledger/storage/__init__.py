"""Output storage: Parquet tables, scratch directories and report workbooks."""

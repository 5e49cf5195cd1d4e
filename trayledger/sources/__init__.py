"""Readers for a site's source data: Parquet tables, CSV exports and price workbooks."""

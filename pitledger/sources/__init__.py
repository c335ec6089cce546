"""Readers for source data from the sites: CSV exports, workbooks and Parquet tables."""

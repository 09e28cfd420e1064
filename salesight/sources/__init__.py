"""Readers: stored Parquet tables, landed delimited files and keyed-in records."""

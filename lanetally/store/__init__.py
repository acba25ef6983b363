"""Reporting table definitions, Parquet storage and the database replica."""

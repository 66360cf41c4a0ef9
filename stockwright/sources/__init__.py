"""Readers: file listings, yearly workbooks, daily stock logs and Parquet datasets."""

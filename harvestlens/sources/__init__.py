"""Readers and writers for workbooks, boundaries, CSV, Parquet tables and saved models."""

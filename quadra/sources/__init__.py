"""Readers and writers: Parquet tables, JSON listings, panel CSV, reports and model artifacts."""

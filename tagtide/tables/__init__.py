"""Keyed result tables with upsert support, backed by Parquet or a relational database."""

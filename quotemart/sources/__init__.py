"""Scans and sinks: raw table folders, JSON lines, CSV, Parquet and JDBC."""

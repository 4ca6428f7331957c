"""Read source tables from Parquet, SQL databases, CSV and JSON lines using explicit schemas."""

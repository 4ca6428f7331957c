"""Spark ML models trained on the catalog. Inputs have one snapshot row per product."""

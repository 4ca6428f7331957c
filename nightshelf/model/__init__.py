"""Data model: table schemas and the mapping from source columns to PIM attributes."""

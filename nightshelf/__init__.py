"""Spark jobs that sync a product information management (PIM) system with an ERP and a web content
database."""

__version__ = "0.1.0"

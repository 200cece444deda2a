"""Retail sales and stock analytics on PySpark."""

__version__ = "0.1.0"

"""Harmonize and analyze state wage-claim records with PySpark."""

__version__ = "0.3.0"

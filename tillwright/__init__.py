"""Turn raw commerce event feeds into clean tables and reports with PySpark."""

__version__ = "0.1.0"

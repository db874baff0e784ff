"""A PySpark e-commerce data warehouse that builds validated master tables and data marts from raw CSV files."""

__version__ = "0.1.0"

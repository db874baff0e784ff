"""Declarative data quality checks, quarantine tables, schema validation and diagnostic reports for failed checks."""

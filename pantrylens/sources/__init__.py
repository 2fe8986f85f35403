"""Reading the source tables, and writing intermediate and result tables."""

from pantrylens.sources.tables import SchemaError, Source, Tables

__all__ = ["SchemaError", "Source", "Tables"]

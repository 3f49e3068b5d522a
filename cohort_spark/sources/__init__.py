"""Readers with declared schemas for every table the queries use."""

from cohort_spark.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]

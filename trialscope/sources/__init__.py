"""Sources and sinks: raw tables, clean-table ingestion, file export."""

from trialscope.sources.tables import SCHEMAS, Tables, as_tables, load, table_path

__all__ = ["SCHEMAS", "Tables", "as_tables", "load", "table_path"]

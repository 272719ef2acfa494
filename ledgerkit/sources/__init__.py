"""Sources and sinks: firm tables, invoice CSV files, report exports and logs."""

from ledgerkit.sources.tables import Tables, read_jdbc, read_table

__all__ = ["Tables", "read_jdbc", "read_table"]

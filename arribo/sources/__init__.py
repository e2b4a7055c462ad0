"""Sources and sinks: landed parquet tables, CSV files and message topics."""

"""Data I/O: declared schemas, warehouse tables, CSV files and result tables."""

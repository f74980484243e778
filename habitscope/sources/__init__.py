"""Data I/O: declared schemas, text logs, CSV files and persisted intermediate tables."""

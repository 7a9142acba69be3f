"""Data sources and sinks: tables, CSV files, report directories and persisted state."""

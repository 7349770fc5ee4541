"""Data sources and sinks: tables, CSV files, the web, object stores and databases."""

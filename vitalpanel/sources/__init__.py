"""Data sources and storage: input tables, CSV files and persisted results."""

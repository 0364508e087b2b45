"""Data sources and sinks: folders, archives, delimited files, tables and SQL databases."""

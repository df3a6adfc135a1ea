"""Data sources and sinks: table directories, incoming files and external databases."""

"""Reports over the core. Each takes a session and a source, and returns a DataFrame.

A source is a warehouse, its folder, or a folder of ``<name>.parquet`` tables. Windows without a
partition appear only over grouped rows whose number a lookup table or the calendar bounds.
"""

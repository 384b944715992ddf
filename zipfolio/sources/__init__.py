"""Readers and writers: the given Parquet tables, monthly CSV files, the processed store and report CSVs,
and GeoJSON boundary features."""

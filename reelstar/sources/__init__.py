"""Data I/O: Parquet inputs, strict CSV parsing, published tables and scratch storage."""

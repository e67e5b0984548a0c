"""Readers: Parquet tables, landed files and workbook decoding."""

"""Readers: the given Parquet tables, the post archive, workbook folders and JDBC."""

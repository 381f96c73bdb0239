"""Readers for tables, drop folders, workbooks and CSV files."""

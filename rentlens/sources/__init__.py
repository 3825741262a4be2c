"""Readers and writers: workbooks, Parquet tables, JSON records and warehouses."""

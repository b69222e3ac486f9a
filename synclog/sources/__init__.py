"""Readers and writers: Parquet tables, raw requests, JDBC databases and the blob store."""

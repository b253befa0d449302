"""Readers and writers: Parquet tables, topic records, JSON lines, JDBC and serving stores."""

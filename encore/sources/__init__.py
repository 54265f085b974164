"""Readers and writers: Parquet tables, saved pages, JDBC and the outbox."""

"""Readers and writers: Parquet tables, flight-log files, topics and sinks."""

"""Readers and writers: declared-schema Parquet scans, Parquet and CSV sinks, a versioned dataset store."""

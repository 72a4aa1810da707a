"""Readers and writers for ZIP archives, the bronze layer and partitioned Parquet tables."""

"""Readers and writers: input tables, JSON documents, Parquet datasets and catalog tables."""

"""Readers and writers for tables, corpus directories, count files, models and published outputs."""

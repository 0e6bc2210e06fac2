"""Readers and writers: raw tables, declared-schema CSV, keyed JSON, files."""

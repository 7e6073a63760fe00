"""Readers and writers: declared-schema tables, files, JSON articles and topic messages."""

"""Readers and writers: the raw tables, export files, topic and prediction store."""

"""Readers and writers: lake tables, files, object stores, JDBC and topic records."""

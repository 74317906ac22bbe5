"""Readers and writers: delimited text, JSON lines, columnar files, key/value files, whole
files, catalog tables, relational databases and message topics."""

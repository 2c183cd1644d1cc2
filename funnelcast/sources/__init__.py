"""Readers and writers: inputs, event shards, JDBC extract, landing, windowed tables, views."""

"""Readers and writers: table schemas, files, catalog objects and connectors."""

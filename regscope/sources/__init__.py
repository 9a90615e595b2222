"""Schemas, readers and the table writer."""

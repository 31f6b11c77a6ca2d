"""Readers and writers for external data: tables, databases, the source catalog and the mapping."""

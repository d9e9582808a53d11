"""Readers and writers: the landed tables, sheet exports and stored results."""

"""Readers and writers: the API, the landing zone, tables, state, the catalog and CSV."""

"""Readers and writers: archives, watchlists, response pages, tables and streams."""

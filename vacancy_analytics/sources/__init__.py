"""Readers and writers: landed pages, stored tables, lookups and published relations."""

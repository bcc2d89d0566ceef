"""Readers and writers for tables, objects, archives, record formats and databases."""

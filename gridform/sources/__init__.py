"""Declared schemas, readers and writers of the landed tables."""

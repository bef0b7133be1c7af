"""Readers of landed and stored tables, and writers of published outputs."""

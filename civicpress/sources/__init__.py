"""Readers for raw tables, landed files and fetched pages."""

"""Ingest files from the landing folder: registry updates, sheet exports and new sources."""

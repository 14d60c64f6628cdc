"""Ingest raw logs and archived day files into the event table, and export events from it."""

"""Batch jobs, grouped by subject area.

In each package, the job modules take DataFrames and paths. ``queries`` runs those jobs on a
snapshot folder, and ``sql`` holds the DuckDB reference queries used by the tests.
"""

"""Structured Streaming jobs.

Each ``start_*`` function starts one job and returns its query. A job can be stopped at any
time and restarted from the same checkpoint without data loss or duplicates.
"""

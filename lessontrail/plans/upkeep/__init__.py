"""Validation and repair jobs for the stored event table."""

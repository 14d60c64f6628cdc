"""Behavior-log analytics for a video-course app, on PySpark."""

__version__ = "0.1.0"

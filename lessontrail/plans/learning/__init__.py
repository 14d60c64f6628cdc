"""Learner viewing analytics: content watched, watch progress and viewing order."""

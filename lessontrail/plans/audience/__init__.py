"""Audience metrics: active users, new users, user growth and per-user profiles."""

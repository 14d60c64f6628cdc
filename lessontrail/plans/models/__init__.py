"""Prediction, segmentation, recommendation and forecasting models trained on event data."""

"""Forecasting, classification and clustering models trained on traffic data."""

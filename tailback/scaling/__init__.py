"""Utilities that keep task sizes bounded, even under heavy key skew."""

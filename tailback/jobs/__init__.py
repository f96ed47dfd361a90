"""Batch jobs whose input and output paths are supplied by the caller."""

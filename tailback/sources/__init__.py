"""Data sources and sinks: tables, message channels and restart-safe stores."""

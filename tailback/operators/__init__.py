"""Traffic logic implemented as DataFrame transformations."""

"""Time-series, ordering and splitting operators that are robust to key skew."""

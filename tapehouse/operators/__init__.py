"""DataFrame transformations that process all instruments and dates at once and do not write tables."""

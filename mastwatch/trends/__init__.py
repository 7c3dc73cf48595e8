"""Time-series analyses: outages, gaps, distribution drift and persistent issues."""

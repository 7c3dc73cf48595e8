"""DataFrame transformations that make up the daily check."""

"""Read exports, lookups and tables, and publish results."""

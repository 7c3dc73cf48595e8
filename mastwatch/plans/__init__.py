"""End-to-end jobs that read input, compose operators and publish tables."""

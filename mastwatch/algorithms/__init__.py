"""Domain-independent DataFrame algorithms that scale to groups of any size."""

"""Streaming versions of the checks, which update tables incrementally as rows arrive.

Measurements arrive days late and out of order, and late rows must still count, so no job uses a
watermark. Spark's state store holds only state bounded by the number of sites. State that grows
over time is kept in tables partitioned by day, and a micro-batch reads only the affected days.
"""

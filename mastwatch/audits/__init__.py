"""Audits of the data-quality rules, lookup lists, KPI feed and vendor counters."""

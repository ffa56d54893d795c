"""Reusable DataFrame operators: deduplication, merges, lookups, nearest place,
reject routing, set operations, top-k and constraint checks."""

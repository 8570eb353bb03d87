"""Reusable operators: row-local list reductions, ranking, merging,
graph and sampling steps built from DataFrame operations."""

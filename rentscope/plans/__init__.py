"""Batch stages, the layered snapshot builder and the named queries."""

"""Relational building blocks that stay distributed: ranks, arg-max, percentiles, splits."""

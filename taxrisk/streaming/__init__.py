"""Incremental maintenance of features as new rows arrive."""

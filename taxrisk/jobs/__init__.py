"""Runnable jobs: each takes (spark, source folder) and returns its result DataFrame."""

"""Marts, features, scores, models and reports as DataFrame plans."""

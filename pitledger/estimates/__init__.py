"""Approximate analytics: sketches, sampling and machine learning models."""

"""Datasets and reports as DataFrame plans."""

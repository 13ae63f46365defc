"""Reusable DataFrame transformations for the pipeline."""

"""Batch jobs that chain operators and write to the warehouse. Each is safe to rerun after a failure."""

"""Structured Streaming jobs. Each persists its progress in the warehouse and can be stopped and resumed."""

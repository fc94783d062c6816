"""Structured Streaming jobs for risk-scoring requests."""

"""Structured Streaming jobs that apply feed deliveries as they arrive."""

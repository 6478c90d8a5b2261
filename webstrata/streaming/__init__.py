"""Structured Streaming jobs that process response files as they arrive in input directories."""

"""Batch jobs that write their results without overwriting or deleting existing data."""

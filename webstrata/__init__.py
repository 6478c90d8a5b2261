"""Spark jobs that detect the technologies websites use from crawls of their home pages."""

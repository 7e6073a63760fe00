"""Structured Streaming jobs over the article topic and over arriving text lines."""

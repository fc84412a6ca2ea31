"""Structured Streaming jobs over the post feed and the topic records."""

"""Structured Streaming sources, collectors and continuous jobs over the post feed."""

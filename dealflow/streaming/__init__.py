"""Structured Streaming over export files and the opportunity change feed."""

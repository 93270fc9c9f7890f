"""Structured Streaming loaders and live aggregates over arriving staging files."""

"""Structured Streaming forms of the load and transform stages."""

"""Structured Streaming jobs over raw files arriving in crawl-day folders."""

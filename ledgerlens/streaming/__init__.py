"""Structured Streaming jobs that keep the enriched panel and scores current."""

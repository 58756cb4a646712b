"""Merge incremental extracts, change feeds and repairs into persisted material tables."""

"""Structured Streaming jobs: the live feed, the four rules as separate queries, archive and file-drop ingest."""

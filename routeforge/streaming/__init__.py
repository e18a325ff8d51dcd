"""Structured Streaming jobs: fare quotes, hourly request volume, text
search and feed-file ingestion, each restartable from its checkpoint."""

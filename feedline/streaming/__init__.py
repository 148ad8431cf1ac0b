"""Structured Streaming jobs: checkpointed topic ingest and live reports."""

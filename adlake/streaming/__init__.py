"""Structured Streaming jobs: continuous cleaning, minute metrics and file ingestion."""

"""Structured Streaming jobs: restartable ingest, encodings, label statistics and running metrics."""

"""Structured Streaming jobs: windowed totals, decoding, point upserts and rollups."""

"""Readers of the raw inputs (CSV rows, text lines, topics, edge files) and writers of stored tables."""

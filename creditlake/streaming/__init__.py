"""Structured Streaming ingest and running summaries, and the latest-version merge.

Streams read the feed's Parquet files as they land, with the declared schema.
Progress and aggregation state live in a checkpoint folder, so a stopped
query resumes where it left off without losing or repeating rows.
"""

"""Structured Streaming jobs: decoding change topics, stream-stream joins,
the speed layer with its per-micro-batch sink, deduplication and upserts."""

"""Structured Streaming jobs that keep the fact and marts current as raw order
lines arrive, plus batch-wise incremental merges keyed by order line."""

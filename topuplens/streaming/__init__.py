"""Structured Streaming jobs with replay-safe, per-batch outputs."""

"""Structured Streaming jobs that keep activity and revenue results current as files land."""

"""Structured Streaming jobs that keep tables current as archive files land."""

"""Structured Streaming jobs for scoring, monitoring and incremental table updates."""

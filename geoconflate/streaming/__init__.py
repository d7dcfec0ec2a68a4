"""Structured Streaming jobs. Each maintains tables that persist across restarts."""

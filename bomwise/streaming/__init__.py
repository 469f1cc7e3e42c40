"""Structured Streaming jobs that apply upload files as they arrive."""

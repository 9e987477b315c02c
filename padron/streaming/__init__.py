"""Structured Streaming jobs: census tabulation and survey intake."""

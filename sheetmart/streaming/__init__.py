"""Structured Streaming jobs: fetch outcomes and enrollment staging as data arrives."""

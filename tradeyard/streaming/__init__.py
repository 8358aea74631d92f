"""Structured Streaming jobs that keep the raw zone and the curated table current as data arrives."""

"""Structured Streaming jobs: result upserts, daily station counts, log alerts, export watch."""

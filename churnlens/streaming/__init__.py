"""Structured Streaming jobs over the review feed, and the keyed tables they upsert into."""

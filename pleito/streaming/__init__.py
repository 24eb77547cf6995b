"""Structured Streaming jobs, their exactly-once upsert sinks and the heavy-hitter sketch."""

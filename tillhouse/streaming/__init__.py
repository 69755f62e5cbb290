"""Structured Streaming jobs for loads and KPIs, with exactly-once semantics across restarts."""

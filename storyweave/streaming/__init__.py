"""Structured Streaming jobs that persist their results to tables and recover after restarts."""

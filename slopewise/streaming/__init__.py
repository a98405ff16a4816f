"""Structured Streaming: restart-safe sinks and stateful operators that never drop late data."""

"""Structured Streaming jobs fed by the speeding-event stream."""

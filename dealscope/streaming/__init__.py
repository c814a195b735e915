"""Structured Streaming jobs over the change log and the activity stream."""

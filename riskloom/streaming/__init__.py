"""Structured Streaming jobs whose output is independent of arrival order, micro-batch boundaries and restarts."""

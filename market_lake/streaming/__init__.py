"""Structured Streaming jobs whose stored results do not depend on micro-batch boundaries or arrival order."""

"""Streaming jobs with checkpoints, their sinks, state reads and replay."""

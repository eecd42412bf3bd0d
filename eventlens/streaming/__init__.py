"""Structured Streaming support for operators, with state that persists across restarts."""

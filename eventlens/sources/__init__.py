"""Data sources: stored tables, file feeds, replays, topics and generators."""

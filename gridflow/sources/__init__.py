"""Data sources and sinks: broker messages, replays and stored tables."""

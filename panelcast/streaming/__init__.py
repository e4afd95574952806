"""Structured Streaming versions of the online jobs: drift signals, daily log
counts and request scoring, with watermarks and checkpointed, replay-safe sinks."""

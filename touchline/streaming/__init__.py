"""Incremental jobs on Structured Streaming: file sources, checkpointed progress, idempotent sinks."""

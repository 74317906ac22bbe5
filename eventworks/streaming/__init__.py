"""Structured Streaming forms of the jobs: file and table streams, exactly-once file sinks,
keyed merges per micro-batch, watermarked windows and checkpointed restarts."""

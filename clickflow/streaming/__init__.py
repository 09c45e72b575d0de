"""Continuous Structured Streaming forms of the jobs: sources, state machines and retry-safe sinks."""

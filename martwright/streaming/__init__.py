"""Structured Streaming versions of the incremental jobs: the status feed and arriving payment files."""

"""Incremental, restart-safe stream jobs and the sinks they write to.

Every job keeps its source offsets and state under a checkpoint folder and
writes each micro-batch idempotently: a batch that runs again after a failure
replaces its own output instead of adding to it.
"""

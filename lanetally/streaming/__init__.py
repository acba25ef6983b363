"""Streaming queries that update tables incrementally as files land.

Each query stores its checkpoint next to its table, so restarting it on the same store resumes it.
Writes are idempotent: replaying a micro-batch after a crash has no effect.
"""

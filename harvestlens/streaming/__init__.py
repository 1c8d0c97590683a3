"""Streaming jobs that incrementally process uploads, reports, revisions and requests."""

"""Structured Streaming jobs.

Each job stores its output table and checkpoint in one directory. When restarted with the same
directory, it resumes from the checkpoint with exactly-once semantics.
"""

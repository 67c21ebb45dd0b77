"""Persistent tables that are updated incrementally, without recomputing history.

Each class owns a directory and persists all of its state there, so a new process resumes where the
previous one stopped. Updates are idempotent: reapplying a delivery has no effect.
"""

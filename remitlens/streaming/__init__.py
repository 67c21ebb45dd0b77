"""Structured Streaming jobs for results that need lower latency than the daily batch run.

Each job has its own directory for its checkpoint and output. Restarting a job on that directory resumes it
without losing or duplicating rows.
"""

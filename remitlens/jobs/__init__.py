"""Batch jobs that read inputs, apply operators and write tables.

Every job is idempotent: rerunning it on the same locations after success or failure gives the same result.
Jobs log counts, dollar amounts and timings, but never claim contents.
"""

"""Structured Streaming jobs that consume the fetch log.

The log has at-least-once delivery and rows can arrive days late, but every fetch must be counted. A
watermark would drop late rows, and operator state would grow unbounded without one. These jobs
therefore keep their state in tables under ``output``: each micro-batch stores the new rows, then
recomputes and updates the affected results. A restarted job resumes where it left off.
"""

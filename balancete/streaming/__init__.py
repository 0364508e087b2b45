"""Streaming jobs that update tables incrementally.

None uses a watermark: statements arrive up to a year late, and late rows must not be dropped.
Results are independent of arrival order, batch size and restarts.
"""

"""Structured Streaming jobs.

These jobs use no watermark: arbitrarily late events must still update their attendance, and a
far-future recorded timestamp must not close windows or evict state for other events.
"""

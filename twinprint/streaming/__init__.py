"""Structured Streaming jobs on the feed of new, corrected and withdrawn molecules."""

"""Structured Streaming jobs that read from file sources.

Exports arrive out of order and weeks apart, so none of these jobs uses a watermark to drop late
data. Each job processes the available files and stops, then resumes from its checkpoint on restart.
"""

"""Structured Streaming jobs that update results incrementally as extracts arrive.

Source rows can arrive weeks late and must still be processed, so no job sets a watermark. Results
are independent of arrival order and micro-batch boundaries.
"""

"""Structured Streaming jobs that incrementally update result tables.

No job uses a watermark, because gameplay and consent records can arrive weeks late and must still
be processed. Results are independent of input order and micro-batch boundaries.
"""

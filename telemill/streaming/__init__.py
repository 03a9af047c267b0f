"""Structured Streaming jobs.

Results are independent of batch boundaries, arrival order and restarts. Late data must never be
dropped, so watermarks can't be used to expire state. State is kept in tables instead of the state
store, and each micro-batch reads only the affected day or id-range partitions.
"""

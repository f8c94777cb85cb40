"""Structured Streaming jobs that keep tables current as data arrives.

Late data is never dropped, and results are independent of micro-batch boundaries and restarts.
"""

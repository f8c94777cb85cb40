"""Readers and explicit schemas for all input data sources."""

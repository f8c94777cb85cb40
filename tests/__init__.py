"""Tests for the Touchline library."""

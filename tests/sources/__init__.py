"""Tests for reading and storing data."""

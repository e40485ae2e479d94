"""Tests for the streaming queries."""

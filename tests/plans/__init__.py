"""Tests for the sales analytics pipelines."""

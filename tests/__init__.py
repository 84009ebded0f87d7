"""Tests for the milepost library."""

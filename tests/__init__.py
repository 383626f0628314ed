"""Tests for the lessontally library."""

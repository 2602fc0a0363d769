"""Tests for the wardlens library."""

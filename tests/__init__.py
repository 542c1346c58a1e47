"""Tests for the tickerloom library."""

"""Tests for the tipoff package."""

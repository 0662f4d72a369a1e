"""Tests of the starmart library."""

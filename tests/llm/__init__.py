"""Tests of the operations that prepare training text."""

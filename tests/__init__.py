"""Test suite for reelstar."""

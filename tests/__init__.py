"""Test suite for curbscore."""

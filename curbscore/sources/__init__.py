"""Readers for the raw inputs and parsers for their payloads."""

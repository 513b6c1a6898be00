"""Shared test helpers: assertions, synthetic tables and brute-force reference results."""

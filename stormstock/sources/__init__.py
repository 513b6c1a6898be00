"""Readers and writers for the alert service, input tables, raw files and job-managed tables."""

"""Batch jobs that validate their input and update stored tables and reports."""

"""Domain-agnostic utilities for distributing large and skewed tables across tasks."""

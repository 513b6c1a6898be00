"""Exceptions raised by jobs before any output is modified."""


class InvalidInput(ValueError):
    """Raised when an input validation failure aborts the whole job."""

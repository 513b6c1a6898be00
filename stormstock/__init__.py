"""Spark pipelines that identify facilities with supply shortages during weather alerts."""

__version__ = "0.1.0"

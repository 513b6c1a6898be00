"""Models that train on historical counts and alerts, and store their results and metrics."""

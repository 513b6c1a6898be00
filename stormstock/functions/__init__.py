"""Row-level column expressions composed from built-in Spark functions."""

"""Streaming jobs. Each takes a stream and an output folder and returns the started query.

These feeds accept arbitrarily late data, so no watermark could evict Spark's state. Unbounded
state is kept in stored tables instead, and each micro-batch reads only the date partitions and
keys that it affects (``arrivals``). No job uses Spark's state store.

``catalog`` maps the jobs to their input tables, and ``runner`` processes their micro-batches.
"""

"""Named queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write tables or reports also accept ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stormstock.plans import (
    alerts,
    archive,
    builds,
    logistics,
    models,
    register,
    risk,
    stock,
    streams,
)

_QUERY_MODULES = (
    builds,
    archive,
    register,
    risk,
    alerts,
    stock,
    logistics,
    models,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }

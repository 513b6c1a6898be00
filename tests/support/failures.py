"""Fault injection helpers for task retries and interrupted commits."""

from __future__ import annotations

import itertools
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext

from stormstock.sources.filesystem import Folder


def fail_first_task_attempt(df):
    """Return the same rows, with each task failing its first attempt after emitting them all."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def stopped_at_commit(number: int, published: bool = False):
    """Inject a failure at the given commit and assert that the job raises it.

    The failure occurs once the commit's files are written: before publishing, or after it if
    ``published`` is true. Patching the rename covers tables, reports and deliveries, because
    jobs publish all of them by renaming a draft.
    """
    original_rename = Folder.rename
    commit_counter = itertools.count(1)

    def rename_with_failure(folder, name, new_name):
        should_fail = "draft" in name and next(commit_counter) == number
        if published or not should_fail:
            original_rename(folder, name, new_name)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(Folder, "rename", rename_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

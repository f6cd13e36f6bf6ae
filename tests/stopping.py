"""Fault injection helpers that interrupt a job between writing a table and committing it."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import SparkSession

from caregrade.sources import files


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_commit(table: str, once_committed: bool = False) -> Iterator[None]:
    """Raise :class:`Stopped` just before ``table`` commits, or just after if ``once_committed``."""
    create_marker = files.create_marker

    def patched_create_marker(spark, path):
        is_target_table = Path(path).parent.parent.name == table
        if once_committed or not is_target_table:
            create_marker(spark, path)
        if is_target_table:
            raise Stopped(path)

    with mock.patch.object(files, "create_marker", patched_create_marker):
        yield


@contextmanager
def stop_at_change(number: int, for_good: bool) -> Iterator[None]:
    """Raise :class:`Stopped` instead of running the DDL or marker write at 0-based ``number``.

    With ``for_good``, all subsequent ones fail too, simulating a killed application.
    """
    change_counter = itertools.count()
    run_sql = SparkSession.sql
    create_marker = files.create_marker

    def maybe_inject_failure() -> None:
        change_index = next(change_counter)
        if change_index == number or (for_good and change_index > number):
            raise Stopped(change_index)

    def patched_sql(spark, statement):
        if statement.startswith(("ALTER", "CREATE", "DROP")):
            maybe_inject_failure()
        return run_sql(spark, statement)

    def patched_create_marker(spark, path):
        maybe_inject_failure()
        create_marker(spark, path)

    with (
        mock.patch.object(SparkSession, "sql", patched_sql),
        mock.patch.object(files, "create_marker", patched_create_marker),
    ):
        yield

"""The two Spark settings that bound the memory and disk usage of the corpus operators.

Pass :data:`CORPUS_SETTINGS` to the session builder. The operators never override a setting that is
already configured on the session; they only supply defaults for unset ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CORPUS_SETTINGS = {_BATCH_BYTES_KEY: str(BATCH_BYTES), _SHUFFLE_CLEANUP_KEY: "true"}


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for jobs that finish in the block, unless already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)

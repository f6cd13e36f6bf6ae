"""Read a source as a file stream and run a job on its micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caregrade.sources.readers import SourceError
from caregrade.sources.schemas import COLUMN_POSITIONS, SOURCE_SCHEMAS


class StreamingJob(ABC):
    """Base class for jobs that apply one source's micro-batches to the tables in a workspace.

    The workspace also holds the stream's checkpoint. On restart, Spark replays the unfinished
    batch with the same batch ID; committing with the label from :func:`format_batch_label`
    makes the replay idempotent.
    """

    def __init__(self, source: str, workspace: str) -> None:
        self.source = source
        self.workspace = workspace

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(
        self, stream_df: DataFrame, available_now: bool = False
    ) -> StreamingQuery:
        """Start or resume the streaming query; with ``available_now``, stop once caught up."""
        writer = stream_df.writeStream.foreachBatch(self.process)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start(checkpointLocation=f"{self.workspace}/checkpoint")


def read_feed(
    spark: SparkSession,
    source: str,
    landing_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir`` using the source's schema."""
    if source in COLUMN_POSITIONS:
        raise SourceError(f"source {source}: a headerless extract cannot be streamed")
    reader = spark.readStream.schema(SOURCE_SCHEMAS[source]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def format_batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch."""
    return f"batch-{batch_id}"

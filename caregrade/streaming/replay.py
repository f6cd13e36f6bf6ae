"""Backfill a streaming job by replaying a stored table through it in batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod, to_date, unix_date, xxhash64

from caregrade.sources import files
from caregrade.streaming.feeds import StreamingJob, read_feed


def replay(df: DataFrame, job: StreamingJob, num_batches: int = 3) -> None:
    """Replay all source rows through a streaming job without modifying them.

    Rows with a ``loaded_at`` are replayed chronologically in equal time ranges; otherwise they are
    hash-partitioned. After each batch lands, the job resumes from its checkpoint and processes all
    available data.
    """
    spark = df.sparkSession
    staging_dir = f"{files.create_scratch_folder(spark, 'replay')}/deliveries"
    landing_dir = files.create_scratch_folder(spark, "landing")
    batched_df = df.withColumn("delivery", _assign_batch_number(df, num_batches))
    batched_df.write.partitionBy("delivery").parquet(staging_dir)

    for index in range(num_batches):
        if files.exists(spark, f"{staging_dir}/delivery={index}"):
            files.move(
                spark,
                f"{staging_dir}/delivery={index}",
                f"{landing_dir}/delivery-{index}",
            )
            job.start(
                read_feed(spark, job.source, landing_dir), available_now=True
            ).awaitTermination()


def _assign_batch_number(df: DataFrame, num_batches: int) -> Column:
    if "loaded_at" in df.columns:
        load_day = unix_date(to_date("loaded_at"))
        min_day, max_day = df.agg(F.min(load_day), F.max(load_day)).first()
        if min_day != max_day:
            return floor((load_day - min_day) * num_batches / (max_day - min_day + 1))
    return pmod(xxhash64(*df.columns), lit(num_batches))

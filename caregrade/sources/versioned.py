"""A versioned Parquet table with atomic commits.

Plain Parquet folders cannot be updated in place, and a failed job leaves partial files behind.
Here every commit is written to a new folder and becomes visible only once its marker file
exists. Labelled commits are idempotent: repeating a label is a no-op, so a failed job or a
replayed batch is safe to retry. A table supports one writer at a time and never deletes files.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from caregrade.frames import create_empty_df, union_all
from caregrade.operators.partitioning import estimate_source_bytes
from caregrade.operators.sifting import bloom_prefilter
from caregrade.sources import files

_COMMIT_LOG_DIR = "_commits"
_FULL, _DELTA, _FOLD = "full", "delta", "fold"
_BUCKET_PREFIX = "_bucket="
# Above this bucket count, even a full-sized task would write files that are too small.
_MAX_BULK_BUCKETS = 64
# Bloom prefiltering pays off once newer commits reach this size and this ratio to older ones.
_SIFT_BYTES, _SIFT_SHARE = 2**20, 0.25
_METADATA_FIELDS = [
    StructField("_commit", IntegerType()),
    StructField("_removed", BooleanType()),
]


class _Commit(NamedTuple):
    number: str
    kind: str
    buckets: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        """The name of both the commit's data folder and its marker file."""
        return "-".join(self)


class _BucketFiles(NamedTuple):
    """The files that one commit wrote to one bucket."""

    commit: _Commit
    bucket: int


class VersionedTable:
    """A merge-on-read table made up of its latest full commit and the subsequent deltas.

    Without ``keys`` a delta appends rows. With ``keys`` it replaces all earlier rows that share
    a key with it, and rows are hash-bucketed on the first key, so an update reads and writes
    only the affected buckets. The first commit fixes the number of ``buckets``, which defaults
    to one per cluster core.

    Once a bucket has ``compact_after`` deltas they are compacted: together with the bucket's
    older rows if the table has keys, and otherwise only with each other.

    Rows are shuffled by bucket before writing, unless ``bulk`` indicates that each task holds
    enough rows to write its own file to every bucket.

    Set ``many_per_key`` if a key usually has many rows. After large deltas, a read then builds a
    Bloom filter from the key columns to drop nearly all superseded rows before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        compact_after: int | None = 16,
        buckets: int | None = None,
        many_per_key: bool = False,
    ) -> None:
        if buckets is not None and buckets < 1:
            raise ValueError(f"a table needs at least one bucket, not {buckets}")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.many_per_key = many_per_key
        self._first_buckets = (
            (buckets or spark.sparkContext.defaultParallelism) if keys else 1
        )
        self._listed: dict[_Commit, list[_BucketFiles]] = {}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first; empty if there are none."""
        return [commit.label for commit in self._commits()]

    def read(
        self, only: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read all rows, or those matching the leading keys in ``only``, which must be non-null.

        With ``before``, read the table as it was just before the commit with that label.
        """
        if only is None:
            return self._merge(self._live(before=before))
        return self.read_buckets(only, before).join(only, only.columns, "semi")[
            self.schema.names
        ]

    def read_buckets(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but return every row in the buckets that the keys hash to."""
        return self._merge(self._live(self._buckets_of(keys), before))

    def scan_buckets(self, keys: DataFrame | None = None) -> DataFrame:
        """Scan the buckets for ``keys``, or all, including superseded rows not yet compacted.

        This avoids a join and suits tables whose rows are only ever replaced by identical ones.
        """
        buckets = self._live(None if keys is None else self._buckets_of(keys))
        return self._rows(self._scan(part for parts in buckets for part in parts))

    def overwrite(
        self, df: DataFrame, label: str | None = None, bulk: bool = False
    ) -> DataFrame:
        """Overwrite the table and return the rows as stored."""
        return self._rows(self._scan(self._commit(df, _FULL, label, bulk)))

    def add(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: DataFrame | None = None,
        bulk: bool = False,
    ) -> DataFrame:
        """Commit a delta and return its rows as stored.

        Existing rows for the keys in ``replacing`` are deleted even if the delta has no new ones.
        """
        if replacing is not None:
            df = union_all([df, replacing.selectExpr(*self.keys, "true AS _removed")])
        added_parts = self._commit(df, _DELTA, label, bulk)
        if self.compact_after:
            self._compact({part.bucket for part in added_parts})
        return self._rows(self._scan(added_parts))

    def upsert(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Merge new rows with existing rows by key; ``combine`` must return one row per key."""
        existing_df = self.read(only=df.select(*self.keys).distinct())
        return self.add(combine(union_all([df, existing_df])), label)

    def superseded_folders(self) -> list[str]:
        """List superseded and aborted commit folders, safe to delete once the writer is done."""
        in_use = {
            _COMMIT_LOG_DIR,
            *(part.commit.name for parts in self._live() for part in parts),
        }
        names = files.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name not in in_use]

    def _commit(
        self, df: DataFrame, kind: str, label: str | None, bulk: bool = False
    ) -> list[_BucketFiles]:
        if label is not None and not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        commits = self._commits()
        commit = next(
            (existing for existing in commits if existing.label == label), None
        )
        if commit is None:
            num_buckets = str(self._bucket_count(commits))
            attempt_id = uuid.uuid4().hex[:8]
            commit = _Commit(
                f"{len(commits):08d}", kind, num_buckets, attempt_id, label or ""
            )
            commit_dir = f"{self.path}/{commit.name}"
            if self.keys:
                metadata_cols = {
                    "_commit": lit(len(commits)),
                    "_bucket": self._bucket(commits),
                }
                tagged_df = df.withColumns(metadata_cols)
                skip_shuffle = bulk and int(num_buckets) <= _MAX_BULK_BUCKETS
                # Rebalancing writes few files per bucket but splits skewed buckets across tasks.
                output_df = (
                    tagged_df
                    if skip_shuffle
                    else tagged_df.hint("rebalance", "_bucket")
                )
                output_df.write.partitionBy("_bucket").parquet(commit_dir)
            else:
                # Append-only tables have one bucket, so no shuffle or metadata columns are needed.
                df.write.parquet(f"{commit_dir}/{_BUCKET_PREFIX}0")
            files.create_marker(
                self.spark, f"{self.path}/{_COMMIT_LOG_DIR}/{commit.name}"
            )
        return self._parts(commit)

    def _compact(self, buckets: Collection[int]) -> None:
        to_compact = []
        for parts in self._live(buckets):
            deltas = [part for part in parts if part.commit.kind == _DELTA]
            if len(deltas) >= self.compact_after:
                to_compact.append(parts if self.keys else deltas)
        if to_compact:
            self._commit(self._merge(to_compact), _FOLD, None)

    def _commits(self) -> list[_Commit]:
        markers = files.list_names(self.spark, f"{self.path}/{_COMMIT_LOG_DIR}")
        return [_Commit(*marker.split("-", 4)) for marker in markers]

    def _bucket_count(self, commits: Sequence[_Commit]) -> int:
        return int(commits[0].buckets) if commits else self._first_buckets

    def _bucket(self, commits: Sequence[_Commit]) -> Column:
        if not self.keys:
            return lit(0)
        key = col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        return pmod(xxhash64(key), lit(self._bucket_count(commits)))

    def _buckets_of(self, keys: DataFrame) -> set[int]:
        bucket_rows = keys.select(self._bucket(self._commits())).distinct().collect()
        return {bucket for (bucket,) in bucket_rows}

    def _parts(self, commit: _Commit) -> list[_BucketFiles]:
        if commit not in self._listed:
            self._listed[commit] = [
                _BucketFiles(commit, int(name.removeprefix(_BUCKET_PREFIX)))
                for name in files.list_names(self.spark, f"{self.path}/{commit.name}")
                if name.startswith(_BUCKET_PREFIX)
            ]
        return self._listed[commit]

    def _live(
        self, buckets: Collection[int] | None = None, before: str | None = None
    ) -> list[list[_BucketFiles]]:
        """Return the active parts of each given bucket (default: all), newest first."""
        commits = self._commits()
        pending_buckets = set(
            range(self._bucket_count(commits)) if buckets is None else buckets
        )
        end = next(
            (i for i, commit in enumerate(commits) if commit.label == before), None
        )
        parts_by_bucket = defaultdict(list)
        seen_compaction = False
        for commit in reversed(commits[:end]):
            if pending_buckets and not (seen_compaction and commit.kind == _DELTA):
                parts = [
                    part
                    for part in self._parts(commit)
                    if part.bucket in pending_buckets
                ]
                for part in parts:
                    parts_by_bucket[part.bucket].append(part)
                if commit.kind == _FULL:
                    break
                if commit.kind == _FOLD and self.keys:
                    pending_buckets -= {part.bucket for part in parts}
                elif commit.kind == _FOLD:
                    seen_compaction = True
        return list(parts_by_bucket.values())

    def _merge(self, buckets: Sequence[Sequence[_BucketFiles]]) -> DataFrame:
        """Merge each bucket's parts, dropping rows superseded by a newer part."""
        newer_parts = [part for parts in buckets for part in parts[:-1]]
        if not self.keys or not newer_parts:
            return self._rows(self._scan(part for parts in buckets for part in parts))
        # Rows in a bucket's latest part cannot be superseded, so they bypass the anti join.
        latest_df = self._scan(parts[0] for parts in buckets)
        older_df = self._scan(part for parts in buckets for part in parts[1:])
        updates_df = self._scan(newer_parts)
        # Unlike a window function, this join can be broadcast or split on skewed keys.
        new_keys = (col(key).alias(f"_new_{key}") for key in self.keys)
        changes_df = updates_df.groupBy(*new_keys).agg(
            F.max("_commit").alias("_latest")
        )
        keys_match = " AND ".join(f"{key} <=> _new_{key}" for key in self.keys)
        is_stale = expr(f"{keys_match} AND _commit < _latest")
        if self._is_worth_sifting(older_df, updates_df):
            versions_df = older_df.select(*self.keys, "_commit").distinct()
            older_df = bloom_prefilter(
                older_df, versions_df.join(changes_df, is_stale, "anti")
            )
        return self._rows(
            union_all([latest_df, older_df.join(changes_df, is_stale, "anti")])
        )

    def _is_worth_sifting(self, older_df: DataFrame, updates_df: DataFrame) -> bool:
        if not self.many_per_key:
            return False
        return estimate_source_bytes(updates_df) >= max(
            _SIFT_BYTES, _SIFT_SHARE * estimate_source_bytes(older_df)
        )

    def _scan(self, parts: Iterable[_BucketFiles]) -> DataFrame:
        schema = StructType([*self.schema, *_METADATA_FIELDS])
        paths = [
            f"{self.path}/{commit.name}/{_BUCKET_PREFIX}{bucket}"
            for commit, bucket in parts
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _rows(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df.filter("_removed IS NULL").select(*self.schema.names)

"""Atomic replacement of catalog tables using views.

Overwriting a catalog table drops it before the new rows are written. Instead, each version is
written to its own table, and users query a view that is repointed once that table is complete.
An existing table with the view's name is renamed, never dropped.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caregrade.functions.sql import literal
from caregrade.sources.readers import CATALOG_PREFIX
from caregrade.sources.writers import write_table


class ViewBackedTable:
    """A catalog table that is overwritten atomically and retains its previous versions."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.spark.table(self.name).select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the rows as stored."""
        version = uuid.uuid4().hex[:8]
        stored_df = write_table(df, f"{CATALOG_PREFIX}{self.name}_{version}")
        if _is_table(self.spark, self.name):
            _migrate_table_to_view(
                self.spark, self.name, f"{self.name}_before_{version}"
            )
        _create_or_alter_view(
            self.spark, self.name, f"SELECT * FROM {self.name}_{version}"
        )
        return stored_df


class VersionedViewGroup:
    """A group of views in one database that switch versions in a single catalog statement.

    Each version has one table ``<name>_<version>`` per name. A routing view unions those tables,
    with one labelled branch each, and every name is a fixed view that selects its own branch.
    Spark prunes the other branches, so a query by name scans only the matching table.
    """

    def __init__(
        self, spark: SparkSession, database: str, view: str, names: Sequence[str]
    ) -> None:
        self._spark = spark
        self._database = database
        self._view = f"{database}.{view}"
        self._names = tuple(names)

    def version(self) -> str | None:
        """Return the routing view's current version, if any, even if its tables were dropped."""
        if not self._spark.catalog.tableExists(self._view):
            return None
        match = re.match(
            r"SELECT '(\w*)' AS version, ",
            _get_view_text(self._spark, self._view) or "",
        )
        if match is None:
            raise FileExistsError(
                f"{self._view} was made elsewhere; rename it to publish here"
            )
        return match[1] or None

    def controls_names(self) -> bool:
        """Return whether every name exists and selects from the routing view."""
        return all(map(self._follows, self._names))

    def is_occupied(self, prev_version: str) -> bool:
        """Whether any name has rows of a version, or of a table or view made elsewhere."""
        return self.version() is not None or any(
            self.source_of(name, prev_version) and not self._follows(name)
            for name in self._names
        )

    def source_of(self, name: str, prev_version: str) -> str | None:
        """Resolve a name to itself or, if missing, to the table :meth:`take_over` moved it to."""
        candidates = (f"{self._database}.{name}", self._table(name, prev_version))
        return next(filter(self._spark.catalog.tableExists, candidates), None)

    def take_over(self, prev_version: str, like: str) -> None:
        """Migrate every name to the routing view without changing the rows it returns.

        Existing rows are preserved as ``prev_version``. Missing names become empty views with
        the schema of version ``like``. If interrupted, repeat the call to finish the migration.
        """
        if self.controls_names():
            return
        if self.is_occupied(prev_version):
            for name in self._names:
                self._keep_rows(name, prev_version, like)
            self.turn(prev_version)
        else:
            _create_or_alter_view(
                self._spark, self._view, self._branches(like, is_shown=False)
            )
        for name in self._names:
            _create_or_alter_view(
                self._spark, f"{self._database}.{name}", self._own_branch(name)
            )

    def turn(self, version: str) -> None:
        """Point the routing view, and every name that selects from it, at ``version``."""
        _create_or_alter_view(
            self._spark, self._view, self._branches(version, is_shown=True)
        )

    def _keep_rows(self, name: str, prev_version: str, like: str) -> None:
        public_name = f"{self._database}.{name}"
        backup_table = self._table(name, prev_version)
        if _is_table(self._spark, public_name):
            _migrate_table_to_view(self._spark, public_name, backup_table)
        elif not self._spark.catalog.tableExists(backup_table):
            exists = self._spark.catalog.tableExists(public_name)
            df = self._spark.table(public_name if exists else self._table(name, like))
            write_table(df if exists else df.limit(0), CATALOG_PREFIX + backup_table)

    def _follows(self, name: str) -> bool:
        return _get_view_text(
            self._spark, f"{self._database}.{name}"
        ) == self._own_branch(name)

    def _own_branch(self, name: str) -> str:
        return f"SELECT {name}.* FROM {self._view} WHERE part = {literal(name)}"

    def _branches(self, version: str, is_shown: bool) -> str:
        def build_branch_sql(part: str) -> str:
            labels = f"{literal(version if is_shown else '')} AS version, {literal(part)} AS part"
            cols = (
                f"{'struct(*)' if name == part else 'NULL'} AS {name}"
                for name in self._names
            )
            table = self._table(part, version)
            return f"SELECT {labels}, {', '.join(cols)} FROM {table} WHERE {is_shown}"

        return " UNION ALL ".join(map(build_branch_sql, self._names))

    def _table(self, name: str, version: str) -> str:
        return f"{self._database}.{name}_{version}"


def _is_table(spark: SparkSession, name: str) -> bool:
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "VIEW"
    )


def _get_view_text(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {key: value for key, value, _ in metadata_rows}.get("View Text")


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    # CREATE OR REPLACE would drop the view first; ALTER updates it atomically.
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} WITH SCHEMA EVOLUTION")
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} WITH SCHEMA EVOLUTION AS {query}")


def _migrate_table_to_view(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a table and create a view under its old name. No catalog does both atomically."""
    try:
        spark.sql(f"ALTER TABLE {name} RENAME TO {new_name.rpartition('.')[2]}")
        _create_or_alter_view(spark, name, f"SELECT * FROM {new_name}")
    finally:
        if not spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {new_name} RENAME TO {name.rpartition('.')[2]}")

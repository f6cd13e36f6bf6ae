"""Persist effective-dated pillar weights and their revision history."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, IntegerType

from caregrade.frames import create_local_df, union_all
from caregrade.sources.readers import CATALOG_PREFIX
from caregrade.sources.schemas import build_schema
from caregrade.sources.versioned import VersionedTable
from caregrade.sources.views import ViewBackedTable
from caregrade.spec import (
    WEIGHT_TYPE,
    ScoringSpec,
    SpecError,
    Weights,
    validate_weights,
)

logger = logging.getLogger(__name__)


class WeightsTable:
    """Pillar weights per care level, stored in a folder or a catalog table (``table:<name>``).

    Superseded rows are retained and marked inactive (SCD Type 2).
    """

    def __init__(
        self, spark: SparkSession, location: str, pillar_names: Sequence[str]
    ) -> None:
        self._location = location
        self._pillars = tuple(pillar_names)
        schema = build_schema(
            care_level=IntegerType(),
            **{f"{name}_weight": WEIGHT_TYPE for name in self._pillars},
            active=BooleanType(),
            as_of=DateType(),
        )
        table_cls = (
            ViewBackedTable if location.startswith(CATALOG_PREFIX) else VersionedTable
        )
        self._table = table_cls(spark, location.removeprefix(CATALOG_PREFIX), schema)

    def create(self, weights: Weights, as_of: dt.date) -> None:
        """Create the table with initial weights dated ``as_of``; no-op if it already exists."""
        if not self._table.exists():
            self._table.overwrite(self._active_rows(weights, as_of).coalesce(1))

    def read(self) -> DataFrame:
        """Read all rows, active and inactive."""
        if not self._table.exists():
            raise FileNotFoundError(f"there is no weights table at {self._location}")
        return self._table.read()

    def active_weights(self) -> Weights:
        """Return the active weights, validating that each level has one row that sums to 1."""
        weights: dict[int, dict[str, Decimal]] = {}
        for row in self.read().filter("active").collect():
            if row.care_level in weights:
                raise SpecError(
                    f"level {row.care_level} has two active rows of weights"
                )
            row_weights = {name: row[f"{name}_weight"] for name in self._pillars}
            weights[row.care_level] = {
                name: w for name, w in row_weights.items() if w is not None
            }
        validate_weights(weights, self._pillars)
        return weights

    def revise(
        self, care_level: int, weights: Mapping[str, Decimal], as_of: dt.date
    ) -> None:
        """Deactivate a level's current row and insert a new one, unless the weights are equal."""
        revision_df = self._active_rows({care_level: weights}, as_of)
        active = self.active_weights()
        if care_level not in active:
            raise SpecError(
                f"there is no level {care_level}; the table has {sorted(active)}"
            )
        if active[care_level] != {
            name: Decimal(weight) for name, weight in weights.items()
        }:
            stays_active = expr(f"active AND care_level != {care_level}")
            history_df = self.read().withColumn("active", stays_active)
            self._table.overwrite(union_all([history_df, revision_df]).coalesce(1))

    def _active_rows(self, weights: Weights, as_of: dt.date) -> DataFrame:
        validate_weights(weights, self._pillars)
        rows = [
            (
                level,
                *(Decimal(level_weights[name]) for name in self._pillars),
                True,
                as_of,
            )
            for level, level_weights in weights.items()
        ]
        return create_local_df(self._table.spark, rows, self._table.schema)


def with_stored_weights(
    spark: SparkSession, spec: ScoringSpec, location: str, as_of: dt.date | None = None
) -> ScoringSpec:
    """Return a copy of the specification with the active weights stored at ``location``.

    The first run seeds the table with the specification's own weights, dated ``as_of`` or
    today. After that, the table is the source of truth.
    """
    table = WeightsTable(spark, location, spec.pillar_names)
    table.create(spec.weights, as_of or dt.date.today())
    weights = table.active_weights()
    if weights != spec.weights:
        logger.warning(
            "using the weights in %s, which differ from the specification's", location
        )
    return spec.with_weights(weights)

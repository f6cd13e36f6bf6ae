"""Run scoring with per-stage checkpoints so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from caregrade.frames import union_all
from caregrade.plans.stages import ScoringPlan
from caregrade.sources.readers import read_sources
from caregrade.sources.spec_file import fingerprint
from caregrade.sources.versioned import VersionedTable
from caregrade.spec import ScoringSpec
from caregrade.standard import STANDARD

logger = logging.getLogger(__name__)

# Maps each checkpoint table to the plan stage it stores, in execution order.
STORED_STAGES = {
    "category_scores": "category_scores",
    "raw_scores": "raw_scores",
    "publish_scores": "published",
}


@dataclass(frozen=True)
class StoredStage:
    """A completed stage read from its checkpoint; ``reused`` if an earlier attempt wrote it."""

    name: str
    rows: DataFrame
    reused: bool


def run_stages(
    spark: SparkSession,
    locations: Mapping[str, str],
    checkpoint_dir: str,
    spec: ScoringSpec = STANDARD,
) -> Iterator[StoredStage]:
    """Checkpoint the stages in order, yielding each as it completes.

    A stage is complete only once it is committed, so files from an interrupted write are never
    read. A checkpoint is reused only by a run with the same locations and spec. Changes to the
    source data are not detected: use a new ``checkpoint_dir`` when the data changes.
    """
    sources = read_sources(spark, locations)
    run_id = "run-" + fingerprint(spec, {name: locations[name] for name in sources})
    completed_stages: dict[str, DataFrame] = {}
    for name, stage in STORED_STAGES.items():
        stage_df = ScoringPlan(sources, spec, **completed_stages).stage(stage)
        table = VersionedTable(spark, f"{checkpoint_dir}/{name}", stage_df.schema)
        reused = run_id in table.labels()
        completed_stages[stage] = table.overwrite(stage_df, run_id)
        logger.info("%s %s", "reused" if reused else "stored", name)
        yield StoredStage(name, completed_stages[stage], reused)


def summarize_stages(stages: Iterable[StoredStage]) -> DataFrame:
    """Return each stage's row count, provider count and score sum for reconciling runs."""
    return union_all(
        stage.rows.select(
            lit(stage.name).alias("stage"),
            count("*").alias("row_count"),
            count_distinct("provider_id").alias("provider_count"),
            F.sum(_get_score_column(stage.rows)).alias("score_sum"),
            lit(stage.reused).alias("reused"),
        )
        for stage in stages
    )


def _get_score_column(df: DataFrame) -> str:
    return "score" if "score" in df.columns else "composite_score"

"""Queries that backfill each streaming job from a folder of source tables in a scratch workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrade.sources.files import create_scratch_folder
from caregrade.sources.readers import read_folder, read_table
from caregrade.standard import STANDARD
from caregrade.streaming.intake import CostIngestionJob
from caregrade.streaming.maxima import PillarMaxima
from caregrade.streaming.monitoring import FeedMonitor
from caregrade.streaming.replay import replay
from caregrade.streaming.rescoring import LiveScores, ScoreAlerts


def stream_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all cost rows and return the resulting published table."""
    sources = read_folder(spark, folder)
    job = LiveScores(spark, sources, create_scratch_folder(spark, "live-scores"))
    replay(sources["cost_scores"], job)
    return job.published()


def stream_score_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all cost rows and return one alert per published score band change in each batch."""
    sources = read_folder(spark, folder)
    job = ScoreAlerts(spark, sources, create_scratch_folder(spark, "alerts"))
    replay(sources["cost_scores"], job)
    return job.alerts()


def stream_cost_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the cost rows into clean and quarantine tables and return row counts by outcome."""
    job = CostIngestionJob(spark, create_scratch_folder(spark, "intake"))
    replay(read_table(spark, folder, job.source), job)
    return job.outcomes()


def stream_pillar_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all experience rows and return the maximum pillar value per provider and category."""
    job = PillarMaxima(
        spark, create_scratch_folder(spark, "maxima"), STANDARD.pillar("experience")
    )
    replay(read_table(spark, folder, job.source), job)
    return job.read()


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all cost rows and return row, late row and null score counts per day and payer."""
    job = FeedMonitor(spark, create_scratch_folder(spark, "monitor"))
    replay(read_table(spark, folder, job.source), job)
    return job.read()

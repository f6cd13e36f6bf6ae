"""Map quality domain codes to names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from caregrade.frames import create_local_df
from caregrade.sources.schemas import build_schema

LOOKUP_SCHEMA = build_schema(domain_code=StringType(), domain_name=StringType())

# Quality domain names, keyed by code.
STANDARD_DOMAINS = {
    "PRV": "Prevention",
    "CHR": "Chronic care",
    "MED": "Medication use",
    "IMG": "Imaging",
    "LAB": "Laboratory tests",
    "SUR": "Surgery",
    "SAF": "Safety",
    "FUP": "Follow-up",
}


def build_domain_lookup(
    spark: SparkSession, names_by_code: Mapping[str, str] = STANDARD_DOMAINS
) -> DataFrame:
    """Build a lookup table of ``domain_code`` and ``domain_name``."""
    return create_local_df(spark, list(names_by_code.items()), LOOKUP_SCHEMA)


def label_domains(quality_detail: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace each row's domain code with its name, or null if the code is not in the lookup.

    A code with conflicting names fails the job, since it would otherwise duplicate rows in the join.
    """
    unique_name_expr = """
        if(min(domain_name) <=> max(domain_name), min(domain_name),
           raise_error('domain code ' || domain_code || ' has several names')) AS domain_name"""
    domain_names = (
        lookup.filter("domain_code IS NOT NULL")
        .groupBy("domain_code")
        .agg(expr(unique_name_expr))
    )
    return quality_detail.join(domain_names, "domain_code", "left").drop("domain_code")

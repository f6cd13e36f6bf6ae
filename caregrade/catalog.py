"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caregrade.audits import queries as audits
from caregrade.models import queries as models
from caregrade.plans import queries as plans
from caregrade.plans import tracing
from caregrade.reports import queries as reports
from caregrade.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, tracing, audits, reports, streaming, models)
    for name, member in vars(module).items()
    if inspect.getmodule(member) is module and not name.startswith("_")
}

"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caregrade.llm.batches import to_arrow_schema

SYLLABLES = {
    "en": "th he in er an ing tion ed ly wh sh ou".split(),
    "de": "sch ein ung ch ge keit ü ß pf tz ie ver".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "...", "x", "É é \x1c 😀 z", "a" * 50_000]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows, coalesced to at most three partitions."""
    arrow_schema = to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: lit("own") for name in (*names, "row", "a.b")})


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def generate_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    """Generate random pseudo-words from the language's syllables."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int, language: str = "en") -> str:
    """Generate a string of space-separated random pseudo-words."""
    return " ".join(generate_words(rng, count, language))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)

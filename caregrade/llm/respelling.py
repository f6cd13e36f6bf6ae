"""Normalize texts by replacing each spelling variant with the root of its group.

The variant table grows with the corpus, so it is never loaded into a single task. Instead, each
text's distinct words are joined against it to collect only the corrections that text needs. Texts
with no corrections pass through unchanged.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    lit,
    regexp_extract_all,
    struct,
)

from caregrade.llm.batches import add_columns, row_id_column
from caregrade.llm.row_lists import apply_text_edits
from caregrade.llm.spelling import LATIN_LETTERS, extract_words
from caregrade.llm.tables import keep

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spellings(
    documents: DataFrame, spellings: DataFrame, *, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace spelling variants in the full ``text`` and add the count as ``n_respelled``.

    ``documents`` must also have a ``doc_id``, which may be null or duplicated. ``spellings`` has
    ``word`` and ``root``, as returned by :func:`~caregrade.llm.spelling.group_spellings`. Its rows
    with a null are ignored, and if a word has several roots, the first in code-point order is used.
    Words are runs of ``letters``. A replacement is upper-cased or capitalized to match the variant;
    as in the grouping step, case conversion applies only to A-Z.

    All other characters, and null or empty texts, are unchanged. Duplicate rows get the same
    output, and empty input returns an empty result. Extra columns pass through, but an existing
    ``n_respelled`` is overwritten.
    """
    variants = (
        spellings.filter("word != root")
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    variants = keep(variants, "variants")
    min_variant_length = variants.agg(F.min(length("word"))).first()[0] or 1

    texts = documents.select(row_id_column().alias("doc_id"), "text")
    corrections = keep(
        extract_words(texts, letters=letters, min_length=min_variant_length, once=True)
        .join(variants, "word")
        .groupBy(col("doc_id").alias("identity"))
        .agg(collect_set(struct("word", "root")).alias("corrections")),
        "corrections",
    )

    def apply_corrections(rows: DataFrame) -> DataFrame:
        tokens = regexp_extract_all("text", lit(f"[{letters}]++|[^{letters}]++"), 0)
        schema = "text string, changes long"
        return add_columns(
            rows, schema, lambda: _replace_variants, tokens, "corrections"
        )

    return apply_text_edits(documents, corrections, apply_corrections, "n_respelled")


def _replace_variants(texts: pa.ListArray, corrections: pa.ListArray) -> Iterator[dict]:
    for text_tokens, text_corrections in zip(texts, corrections, strict=True):
        root_by_word = {
            entry["word"]: entry["root"] for entry in text_corrections.as_py()
        }
        tokens, count = text_tokens.as_py(), 0
        for index, token in enumerate(tokens):
            if (root := root_by_word.get(token.translate(_TO_LOWER))) is not None:
                tokens[index], count = _match_case(token, root), count + 1
        yield {"text": "".join(tokens), "changes": count}


def _match_case(variant: str, root: str) -> str:
    if variant == variant.translate(_TO_UPPER) != variant.translate(_TO_LOWER):
        return root.translate(_TO_UPPER)
    if variant[0] in string.ascii_uppercase:
        return root[:1].translate(_TO_UPPER) + root[1:]
    return root

"""Language identification with hyperdimensional profiles.

Each letter is assigned a random bipolar (+1/-1) vector. A trigram vector binds its three letter
vectors, each rotated by its position, and a profile bundles (sums) the trigram vectors of a text or
language. A text is assigned the language whose profile has the highest cosine similarity. See
Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).

Trigrams are weighted by the square root of their count, so a few common words or one repeated
line cannot dominate the profile. Weights are integers, so results do not depend on partitioning.

A text's cosine similarity grows with its number of distinct trigrams d, roughly as
``sqrt(1 - exp(-d / b))``, where the *breadth* b is a per-language scale parameter. A filter model
estimates each breadth from held-out texts, and rejects texts that score far below others of the
same language and size.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    create_map,
    expm1,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    xxhash64,
)

from caregrade.llm.batches import (
    add_columns,
    map_batches,
    segment_ids,
    iter_text_blocks,
    whole_text,
)
from caregrade.llm.tables import working_tables

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_WEIGHT_SCALE = 4
_TRIGRAM_BATCH_SIZE = 256
# Small enough that a row index and three letter indices fit in one 64-bit key.
_BLOCK_ROWS = 256
_BLOCK_BYTES = 2**19
# One fold is held out. A language needs _MIN_HELD_OUT held-out texts to get its own threshold.
_NUM_FOLDS = 5
_MIN_HELD_OUT = 5


class LanguageModel(NamedTuple):
    """One L2-normalized prototype per language, sorted by language name.

    For filter models, ``breadths`` maps each language to its 90th-percentile breadth.
    """

    languages: list[str]
    prototypes: np.ndarray
    breadths: Mapping[str, float] = {}


def fit_languages(
    documents: DataFrame, *, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageModel:
    """Fit a prototype for each ``lang`` from the full ``text`` of its labelled documents.

    Rows with a null language, a null text or no letters are ignored; duplicates are counted each
    time. If there are no usable rows, the model has no languages. Raises ``ValueError`` if there
    are more than ``max_languages`` languages, since the prototypes are sent to every task.
    """
    return _fit_prototypes(
        _count_labelled_trigrams(documents), dimensions, max_languages
    )


def fit_language_filter(
    documents: DataFrame, *, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageModel:
    """Fit the :func:`fit_languages` model and calibrate a rejection threshold per language.

    A fifth of the labelled texts is held out, split by hash so duplicates land in the same fold,
    and scored against prototypes fitted on the rest. Each language's breadth is estimated from its
    correctly classified texts. A language with fewer than five falls back to the breadth pooled
    over all languages, provided there are at least five in total.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), "text"
    )
    is_held_out = pmod(xxhash64("text"), lit(_NUM_FOLDS)) == 0
    with working_tables(documents.sparkSession, "trigrams") as store:
        train_counts = store(
            _sum_trigram_counts(_count_labelled_trigrams(labelled.filter(~is_held_out)))
        )
        calibration_model = _fit_prototypes(train_counts, dimensions, max_languages)
        all_counts = train_counts.unionByName(
            _count_labelled_trigrams(labelled.filter(is_held_out))
        )
        model = _fit_prototypes(all_counts, dimensions, max_languages)

    # Rounding keeps cardinality low, so the exact percentile needs little memory.
    log_breadth = "round(ln(n_trigrams / -log1p(-pow(least(score, 0.999), 2))), 2)"
    estimates = dict(
        identify_languages(labelled.filter(is_held_out), calibration_model)
        .filter("lang_pred = lang AND score > 0")
        .rollup("lang")
        .agg(expr(f"exp(percentile({log_breadth}, 0.9))"), count("*").alias("n"))
        .filter(col("n") >= _MIN_HELD_OUT)
        .drop("n")
        .collect()
    )
    if not estimates:
        return model
    breadths = {
        language: estimates.get(language, estimates[None])
        for language in model.languages
    }
    return model._replace(breadths=breadths)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cosine ``score`` (0..1) and ``n_trigrams``.

    Only the full ``text`` is read. Rows are classified independently, so duplicates get identical
    results and empty input returns an empty result. Texts that are null, empty or have no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken by
    language name. Existing columns with the output names are overwritten.
    """

    def predict(texts: pa.Array) -> Iterator[dict]:
        for block in iter_text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS):
            strings = block.to_pylist()
            counts = _count_trigrams(strings, np.arange(len(strings)))
            profiles = _bundle_vectors(counts, len(strings), model.prototypes.shape[1])
            similarities = np.round(_l2_normalize(profiles) @ model.prototypes.T, 9)
            distinct_counts = np.bincount(counts.groups, minlength=len(strings))
            for text, scores, n_trigrams in zip(
                strings, similarities, distinct_counts, strict=True
            ):
                language, score = UNDETERMINED, 0.0
                if model.languages and any(map(str.isalpha, text)):
                    language = model.languages[scores.argmax()]
                    score = min(max(scores.max(), 0.0), 1.0)
                yield {"lang_pred": language, "score": score, "n_trigrams": n_trigrams}

    schema = "lang_pred string, score double, n_trigrams long"
    return add_columns(documents, schema, lambda: predict, whole_text("text"))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    tolerance: float = 0.55,
    sigmas: float = 3,
) -> DataFrame:
    """Keep rows whose full text is in one of the model's languages, preserving the input schema.

    With a filter model, a text's score must exceed ``tolerance`` times the expected score for its
    language and size. With any model, it must exceed ``sigmas`` times ``1 / sqrt(dimensions)``, the
    standard deviation of the similarity between unrelated profiles. Texts that are null, empty or
    have no letters are always dropped, and a model with no languages drops only those. Empty input
    returns an empty result.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    threshold = lit(sigmas / model.prototypes.shape[1] ** 0.5)
    if model.breadths:
        breadths = create_map(
            *(lit(part) for pair in model.breadths.items() for part in pair)
        )
        expected_score = sqrt(-expm1(-col("n_trigrams") / breadths[col("lang_pred")]))
        threshold = greatest(threshold, tolerance * expected_score)
    predictions = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(col("score") > threshold).select("row.*")


class _TrigramCounts(NamedTuple):
    """Trigram counts per group of texts, with each trigram packed as three code points."""

    groups: np.ndarray
    trigrams: np.ndarray
    counts: np.ndarray


def _count_labelled_trigrams(documents: DataFrame) -> DataFrame:
    """Return partial counts ``n`` per ``lang`` and ``trigram``."""
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), whole_text("text").alias("text")
    )
    return map_batches(
        labelled, "lang string, trigram long, n long", _count_by_language
    )


def _sum_trigram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))


def _fit_prototypes(
    counts: DataFrame, dimensions: int, max_languages: int
) -> LanguageModel:
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def compute_partial_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            counts = _TrigramCounts(
                languages.indices.to_numpy(),
                batch["trigram"].to_numpy(),
                batch["n"].to_numpy(),
            )
            profiles = _bundle_vectors(counts, len(languages.dictionary), dimensions)
            yield {"lang": languages.dictionary, "profile": list(profiles)}

    profiles = (
        map_batches(
            _sum_trigram_counts(counts),
            "lang string, profile array<double>",
            compute_partial_profiles,
        )
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(array_sort(collect_list(struct("pos", "value")))["value"].alias("profile"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    profiles.sort()
    prototypes = np.array([row.profile for row in profiles]).reshape(-1, dimensions)
    return LanguageModel([row.lang for row in profiles], _l2_normalize(prototypes))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        offset = 0
        for block in iter_text_blocks(batch["text"], 2 * _BLOCK_BYTES, _BLOCK_ROWS):
            languages = batch["lang"][offset : offset + len(block)].dictionary_encode()
            trigram_counts = _count_trigrams(
                block.to_pylist(), languages.indices.to_numpy()
            )
            language_names = languages.dictionary.take(trigram_counts.groups)
            yield {
                "lang": language_names,
                "trigram": trigram_counts.trigrams,
                "n": trigram_counts.counts,
            }
            offset += len(block)


def _count_trigrams(texts: list[str], group_ids: np.ndarray) -> _TrigramCounts:
    """Count the trigrams centered on each letter, treating non-letters as spaces."""
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
    unique_points = np.flatnonzero(np.bincount(code_points))
    alphabet, inverse = np.unique(
        [_normalize_char(chr(point)) for point in unique_points], return_inverse=True
    )
    point_to_letter_id = np.zeros(unique_points[-1] + 1, np.int64)
    point_to_letter_id[unique_points] = inverse
    letter_ids = point_to_letter_id[code_points]
    radix = len(alphabet)

    keys = group_ids.astype(np.int64)[
        segment_ids([len(text) + 1 for text in texts])[:-1]
    ]
    for shifted_ids in (letter_ids[:-2], letter_ids[1:-1], letter_ids[2:]):
        keys *= radix
        keys += shifted_ids
    # The space sorts first in the alphabet, so its id is 0.
    keys, counts = np.unique(keys[letter_ids[1:-1] > 0], return_counts=True)

    trigrams = np.zeros_like(keys)
    for position in range(3):
        keys, letter_id = np.divmod(keys, radix)
        trigrams |= alphabet[letter_id] << (position * _CODE_POINT_BITS)
    return _TrigramCounts(keys, trigrams, counts)


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _bundle_vectors(
    trigram_counts: _TrigramCounts, n_groups: int, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of each group's trigram vectors."""
    order = np.argsort(trigram_counts.trigrams)
    trigrams, columns = np.unique(trigram_counts.trigrams[order], return_inverse=True)
    rows = trigram_counts.groups[order]
    weights = np.rint(_WEIGHT_SCALE * np.sqrt(trigram_counts.counts[order]))

    negative_sums = np.zeros((n_groups, dimensions))
    # Integer sums are exact in float32 as long as they stay below 2**24.
    dtype = (
        np.float32
        if weights.max(initial=0) * _TRIGRAM_BATCH_SIZE < 2**24
        else np.float64
    )
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        bits = _encode_trigrams(
            trigrams[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        batch_slice = slice(*np.searchsorted(columns, [start, start + len(bits)]))
        weight_matrix = np.zeros((n_groups, len(bits)), dtype)
        weight_matrix[rows[batch_slice], columns[batch_slice] - start] = weights[
            batch_slice
        ]
        negative_sums += weight_matrix @ bits.astype(dtype)
    return np.bincount(rows, weights, n_groups)[:, None] - 2 * negative_sums


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, where a set bit means -1, so multiplying signs is XOR."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (trigrams >> (position * _CODE_POINT_BITS)) % 2**_CODE_POINT_BITS
        letters, inverse = np.unique(code_points, return_inverse=True)
        packed_vectors ^= np.roll(
            _letter_vectors(letters, dimensions), position, axis=1
        )[inverse]
    return np.unpackbits(packed_vectors, axis=1)


def _letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    digests = (
        hashlib.shake_128(b"%d" % point).digest(dimensions // 8)
        for point in code_points
    )
    return np.frombuffer(b"".join(digests), np.uint8).reshape(len(code_points), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)

import random

import pyarrow as pa
import pytest

from caregrade.llm.passages import redact_spans, iter_shingle_positions
from caregrade.llm.words import bare_words, shingle_sets
from tests.llm.corpora import EDGE_CASE_TEXTS


def passages(text: str, item: str, width: int) -> list[str]:
    (shingles,) = shingle_sets(bare_words(pa.array([item])), width)
    _, positions, _ = iter_shingle_positions(pa.array([item, text, item]), width)
    return [text[start:end] for start, end in positions.passages(shingles, width)]


def test_matches_are_merged_only_across_short_gaps():
    item = "a b c d e f"
    assert passages("😀 A, b c x y d e f!", item, 3) == ["A, b c x y d e f"]
    assert passages("a b c x y z d e f a", item, 3) == ["a b c", "d e f"]
    assert passages("a b", item, 3) == []


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:], ids=range(len(EDGE_CASE_TEXTS) - 1)
)
def test_edge_case_texts_have_no_matching_passages(text):
    (positions,) = iter_shingle_positions(pa.array([text]), 2)
    assert (
        positions.passages(shingle_sets(bare_words(pa.array(["not here"])), 2)[0], 2)
        == []
    )


def test_segmenting_text_preserves_tokenization():
    rng = random.Random(1)
    characters = "aB1 \n.’“。éß™ﬁ½😀东のｶนﾞ้ำ́‍\xad\xa0"
    texts = pa.array(
        "".join(rng.choices(characters, k=12)) + " end" for _ in range(3000)
    )
    words = bare_words(texts)
    # Every text has fewer than 30 words, so each produces one shingle covering the whole text.
    cases = zip(
        iter_shingle_positions(texts, 30),
        shingle_sets(words, 30),
        words.lengths,
        strict=True,
    )
    assert all(
        positions.passages(shingle, width) for positions, shingle, width in cases
    )


def test_redaction_merges_overlapping_and_adjacent_spans():
    assert redact_spans("0123456789", [(7, 9), (0, 3), (1, 2), (3, 5)], "#") == (
        "#56#9",
        2,
    )
    assert redact_spans("as it was", [], "#") == ("as it was", 0)

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from caregrade.llm import simhash
from caregrade.llm.simhash import (
    GridSettings,
    drop_simhash_duplicates,
    embed_fingerprint,
    group_simhashes,
    simhash_texts,
)
from caregrade.llm.tiles import union_pairs
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64 - among, 64), num_bits))


def test_fingerprints_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One Two", "one two three", "a tie of two", "so so so so so then it ends"),
        *(generate_text(rng, size, "de") for size in (5, 40, 70_000)),
    ]
    df = add_conflicting_columns(create_documents_df(spark, texts), "fingerprint")
    result_df = simhash_texts(df)
    assert result_df.columns == df.columns
    assert collect_column_by_id(result_df, "fingerprint") == [
        signed(brute_force.simhash(text)) for text in texts
    ]


@pytest.mark.parametrize("segment_bits", [2, 4, 16])
def test_embedding_hamming_distance_equals_manhattan_distance_of_popcounts(
    spark, segment_bits
):
    def count_bits_per_segment(value: int) -> np.ndarray:
        return (
            np.array(list(f"{value:064b}"), int).reshape(-1, segment_bits).sum(axis=1)
        )

    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    df = table(spark, FINGERPRINT_SCHEMA, enumerate(map(signed, fingerprints)))
    points = collect_column_by_id(
        df.withColumn("point", embed_fingerprint(col("fingerprint"), segment_bits)),
        "point",
    )
    for value, point in zip(fingerprints, points, strict=True):
        manhattan = np.abs(
            count_bits_per_segment(value) - count_bits_per_segment(fingerprints[-1])
        ).sum()
        assert ((point ^ points[-1]) % 2**64).bit_count() == manhattan
        assert manhattan <= (value ^ fingerprints[-1]).bit_count()


@pytest.mark.parametrize(
    "settings",
    [GridSettings(tile_points=5), GridSettings(max_distance=2, segment_bits=8)],
)
def test_groups_match_brute_force(spark, settings):
    rng = random.Random(3)
    originals = [rng.getrandbits(64) for _ in range(300)]
    neighbors = [flip_random_bits(rng, value, rng.randint(0, 5)) for value in originals]
    dense_cluster = [
        flip_random_bits(rng, originals[0], rng.randint(2, 8), among=20)
        for _ in range(400)
    ]
    chain = [2**length - 1 for length in range(0, 65, 2)]
    # The last two values have equal popcounts in every segment but a large Hamming distance.
    fingerprints = [
        *originals,
        *neighbors,
        *dense_cluster,
        *chain,
        int("01" * 32, 2),
        int("10" * 32, 2),
    ]
    rng.shuffle(fingerprints)
    groups_df = group_simhashes(
        table(spark, FINGERPRINT_SCHEMA, enumerate(map(signed, fingerprints))), settings
    )
    expected = brute_force.find_simhash_components(fingerprints, settings.max_distance)
    assert collect_column_by_id(groups_df, "component_id") == expected
    assert collect_column_by_id(groups_df, "kept") == [
        component_id == doc_id for doc_id, component_id in enumerate(expected)
    ]


def test_skewed_cell_avoids_all_pairs_comparison(spark):
    def spy_links(tiled_df, max_distance):
        within_count, left_count, right_count = (
            count_if(col("side") == side) for side in (0, -1, 1)
        )
        pair_count = (
            within_count * (within_count - 1) / 2 + left_count * right_count
        ).alias("pairs")
        comparison_counts.append(
            tiled_df.groupBy("bucket", "tile")
            .agg(pair_count)
            .agg(F.sum("pairs"))
            .first()[0]
        )
        return original_links(tiled_df, max_distance)

    # Each segment is 01 or 10, so all fingerprints share every grid cell.
    # Near-duplicate pairs differ by one flipped segment.
    rng = random.Random(5)
    comparison_counts = []
    original_links = simhash._links
    colliding_fingerprints = [
        int("".join(rng.choices(["01", "10"], k=32)), 2) for _ in range(10_000)
    ]
    fingerprints = colliding_fingerprints + [
        value ^ 3 << 2 * rng.randrange(32) for value in colliding_fingerprints[:500]
    ]
    df = table(spark, FINGERPRINT_SCHEMA, enumerate(map(signed, fingerprints)))
    with mock.patch.object(simhash, "_links", spy_links):
        groups_df = group_simhashes(df, GridSettings(tile_points=16))

    fingerprint_array = np.array(fingerprints, np.uint64)
    first_neighbor_ids = [
        (np.bitwise_count(fingerprint_array ^ value) <= 3).argmax()
        for value in fingerprint_array
    ]
    assert collect_column_by_id(groups_df, "component_id") == first_neighbor_ids
    assert sum(filter(None, comparison_counts)) < 200 * len(fingerprints)


def test_groups_near_duplicates_and_blank_texts(spark):
    rng = random.Random(4)
    original = generate_text(rng, 5000)
    unrelated = generate_text(rng, 5000)
    texts = [
        None,
        original,
        unrelated,
        replace_random_words(rng, original, 1),
        " ",
        original.upper(),
    ]
    groups_df = group_simhashes(simhash_texts(create_documents_df(spark, texts)))
    assert collect_column_by_id(groups_df, "component_id") == [0, 1, 2, 1, 0, 1]


def test_handles_null_and_duplicate_ids_and_fingerprints(spark):
    rows = [
        (None, 1),
        (5, 3),
        (5, 3),
        (7, 0),
        (None, -1),
        (8, None),
        (9, None),
        (5, 255 << 20),
    ]
    input_df = add_conflicting_columns(
        table(spark, FINGERPRINT_SCHEMA, rows), "node", "lowest", "component_id"
    )
    assert collect_rows(group_simhashes(input_df)) == [
        (None, -1, None, True),
        (None, 1, 5, False),
        *[(5, 3, 5, True)] * 2,
        (5, 255 << 20, 5, True),
        (7, 0, 5, False),
        (8, None, 8, True),
        (9, None, 9, True),
    ]


def test_deduplication_keeps_one_row_per_group_regardless_of_ids(spark):
    rng = random.Random(4)
    long_text = f"long {generate_text(rng, 60_000)}"
    rows = [
        *[
            (9, long_text),
            (5, f"{long_text} end"),
            (5, long_text.upper()),
            (None, long_text),
        ],
        *[(5, "same id but other words"), (None, "no id"), (None, "NO ID")],
        *[(7, None), (8, " "), (6, ""), (6, "")],
    ]
    conflicting_columns = "identity", "fingerprint", "kept", "row"
    input_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), *conflicting_columns
    )
    deduplicated_df = drop_simhash_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_rows(
        deduplicated_df.selectExpr("doc_id", "lower(left(text, 5))", "fingerprint")
    ) == [
        (None, "no id", "own"),
        (5, "long ", "own"),
        (5, "same ", "own"),
        (6, "", "own"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_simhashes(simhash_texts(create_documents_df(spark, []))).collect() == []
    )
    assert drop_simhash_duplicates(create_documents_df(spark, [])).collect() == []


def test_grid_resolution_increases_with_corpus_size():
    corpus_sizes = (0, 4 * 10**8, 10**9, 5 * 10**10, 10**15)
    assert list(map(GridSettings().axis_groups, corpus_sizes)) == [6, 6, 7, 9, 12]


def test_union_pairs_sets_each_root_to_component_minimum():
    roots = np.arange(7)
    union_pairs(roots, np.array([[6, 5, 4], [5, 4, 2]]))
    union_pairs(roots, np.array([[6, 0], [1, 3]]))
    assert roots.tolist() == [0, 1, 1, 0, 1, 1, 1]


@pytest.mark.parametrize(
    "bad", [{"max_distance": 32}, {"segment_bits": 3}, {"tile_points": 0}]
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        GridSettings(**bad)

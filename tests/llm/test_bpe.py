import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caregrade.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    read_ranks,
    split_at_safe_boundaries,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def encode(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("plain", **options).encode_ordinary


def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, ranks, encode):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "They'll  say <|endoftext|>\n\n 12.5% isn't 多少，对吗。 ",
        generate_text(random.Random(1), 30_000, "de"),
        "ab1é" * 60_000,
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    result_df = decode_tokens(encode_texts(docs_df, ranks, chunk_chars=7), ranks)
    assert result_df.columns == docs_df.columns
    assert collect_column_by_id(result_df, "token_ids") == [
        encode(text or "") for text in texts
    ]
    assert collect_column_by_id(result_df, "decoded") == [
        (text or "").encode() for text in texts
    ]
    assert encode_and_decode(docs_df, ranks).collect() == result_df.collect()


def test_encoding_of_long_runs_matches_tiktoken(spark, ranks, encode):
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["\u180e", "\u200b"]
    texts = [
        # U+0558 is classified as a letter only in newer Unicode versions.
        "ab1é" * 60_000 + "a\u0558's",
        *(
            f"a{space * 300}{suffix}"
            for space in spaces
            for suffix in ("", "b", " b", "'s", "\n.")
        ),
        " \n" * 300_000 + " end",
    ]
    token_ids = collect_column_by_id(
        encode_texts(create_documents_df(spark, texts), ranks), "token_ids"
    )
    assert token_ids == list(map(encode, texts))


def test_very_long_whitespace_run_round_trips(spark, ranks):
    text = f"start{' ' * 1_100_000}end"
    result_df = decode_tokens(
        encode_texts(create_documents_df(spark, [text]), ranks), ranks
    )
    assert result_df.select("decoded").first().decoded == text.encode()


@settings(database=None, deadline=None, max_examples=500)
@given(st.text("asltZ1' \t\n\r\x1c\x85 .,!é多の。😀", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_token_ids(encode, text, chunk_chars):
    chunks = list(split_at_safe_boundaries(text, chunk_chars))
    assert "".join(chunks) == text
    assert [rank for chunk in chunks for rank in encode(chunk)] == encode(text)


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks):
    partial_utf8_id = ranks["é".encode()[:1]]
    token_id_lists = [[partial_utf8_id], [], None, [1, None], [len(ranks)], [-1]]
    decoded_df = decode_tokens(
        table(spark, "id long, token_ids array<int>", enumerate(token_id_lists)), ranks
    )
    assert collect_column_by_id(decoded_df, "decoded") == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_tokens(
            encode_texts(create_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_read_ranks_rejects_file_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(str(tmp_path / "short.tiktoken"))

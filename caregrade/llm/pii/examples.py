"""Generate synthetic training examples for corpora without PII annotations.

Random values of each PII kind, along with hard negatives (non-PII numbers and codes that resemble
them), are inserted between words sampled from the corpus. All values are synthetic. The labels
define the policy that the classifier learns: a card-formatted number is PII, even with an invalid
check digit, unless the preceding words indicate otherwise; a bare nine- or ten-digit number, or a
random key, is PII only if the preceding words indicate so.
"""

from __future__ import annotations

import math
import random
import string
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from caregrade.llm.batches import add_columns, whole_text
from caregrade.llm.pii.candidates import (
    KINDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from caregrade.llm.pii.features import PII_CUES, NON_PII_CUES
from caregrade.llm.tables import keep

# Template placeholders: # is a digit, % a hexadecimal digit, * a letter or digit, ~ a number up to
# 255 and & a word from the corpus.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "&.&@&.example.com",
        "&##@example.org",
        "é&@&.example",
        "& [at] & [dot] com",
        "&.&(at)&(dot)org",
        "&## at & dot net",
    ),
    "ip": (
        "~.~.~.~",
        "~[.]~[.]~[.]~",
        "2001:db8:%%%%:%%%%:%%%:%%%%:%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### ### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "0## #### ####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "ES00" + "#" * 20,
        "GB00 TEST #### #### #### ##",
    ),
    "secret": (),
}
_CUE_DEPENDENT_TEMPLATES = {
    "card": ("#" * 13, "#" * 15, "#" * 19),
    "phone": ("##########", "### ### ####"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "*" * 20, "*" * 36, "&_" + "*" * 24),
}
_INVALID_TEMPLATES = {
    "card": ("0.################", "19## 19## 20## 20##"),
    "ip": ("##:##:##", "3##.4##.###.###", "~.9##.~.~"),
}
_NON_PII_TEMPLATES = (
    *(template for templates in _INVALID_TEMPLATES.values() for template in templates),
    *("#" * length for length in (9, 10, 13, 14, 18)),
    *("%" * length for length in (32, 40, 64)),
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "&-&-&-20##-&-&",
    "&@#",
    "&@&",
)
_CUED_NON_PII_TEMPLATES = {
    "reference": (
        "#" * 16,
        "####-####-####-####",
        "###-###-####",
        "###-##-####",
        "*" * 22,
    ),
    "measure": ("#" * 16, "#" * 13, "#" * 10, "#" * 9),
    "software": ("%" * 32, "%" * 40, "%" * 64, "&@latest"),
}
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}
_CUE_PREFIXES = ("{} ", "{}: ", "{}=", '{} = "', "{} number ", "{} is ", "{} #")
_VALUE_SUFFIXES = ("", "", "", ".", ",", "!", '"', ")", ";", "\n")
_FILLER_WORDS = ("the", "and", "with", "from", "please", "here", "today", "our")
_CONTEXT_WORDS = 12

# All (kind, template) pairs used to generate PII values.
PII_TEMPLATES = tuple(
    (kind, template)
    for kind in KINDS
    for template in _UNAMBIGUOUS_TEMPLATES[kind]
    + _CUE_DEPENDENT_TEMPLATES.get(kind, ())
)

Templates = Collection[tuple[str, str]]


def generate_synthetic_examples(
    documents: DataFrame, size: int = 6000, forms: Templates = PII_TEMPLATES
) -> DataFrame:
    """Generate ``size`` annotated rows: ``text``, and ``spans`` of ``kind``, ``start`` and ``end``.

    Each example takes its words from its own context window, which may be sampled from any position
    in any document. PII values are generated from ``forms``, a subset of :data:`PII_TEMPLATES`, so
    that formats can be held out. The output is deterministic for the same texts, and an empty
    corpus still produces examples.

    The result is materialized because generating and consuming it in one task would need two Python
    workers per core, and the extra workers would stay alive for the rest of the application.
    """
    if not forms or not set(forms) <= set(PII_TEMPLATES):
        raise ValueError("forms must be some of PERSONAL_FORMS")
    contexts = _sample_contexts(documents, size) or [[]]

    def generate_batch(seeds: pa.Array) -> Iterator[dict]:
        for seed in seeds.to_pylist():
            words = [*_FILLER_WORDS, *contexts[seed % len(contexts)]]
            yield generate_example(random.Random(seed), words, forms)

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    examples = add_columns(
        documents.sparkSession.range(size), schema, lambda: generate_batch, "id"
    )
    return keep(examples.drop("id"), "examples")


def generate_example(
    rng: random.Random, words: list[str], forms: Templates = PII_TEMPLATES
) -> dict:
    """Generate one short text of words and synthetic values, annotated with its PII spans."""
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, template, cues = _choose_template(rng)
        is_pii = kind is not None
        while is_pii and (kind, template) not in forms:
            kind, template, cues = _choose_template(rng)
        prefix = "".join(
            f"{word} " for word in rng.choices(words, k=rng.choice((0, 1, 4, 6)))
        )
        if cues:
            prefix += rng.choice(_CUE_PREFIXES).format(rng.choice(cues))
        value = _with_check_digits(rng, kind, _fill_template(rng, template, words))
        if rng.random() < 0.1:
            prefix, value = prefix.upper(), value.upper()
        if kind:
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{rng.choice(_VALUE_SUFFIXES)} "
    return {
        "text": text + " ".join(rng.choices(words, k=rng.randint(0, 4))),
        "spans": spans,
    }


def _sample_contexts(documents: DataFrame, size: int) -> list[list[str]]:
    """Sample up to ``size`` windows of alphabetic words, at offsets chosen by hashing the texts."""
    samples_per_text = size / max(documents.count(), 1)
    texts = documents.select(whole_text("text").alias("text"))
    sampled = texts.filter(xxhash64("text") / 2.0**64 + 0.5 <= samples_per_text).select(
        xxhash64("text").alias("source"),
        regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,20}(?!\S)"), 0).alias("words"),
    )

    def sample_window(index: Column) -> Column:
        key = xxhash64("source", index)
        start = (pmod(key, F.size("words")) + 1).cast("int")
        return struct(
            key.alias("lot"), F.slice("words", start, _CONTEXT_WORDS).alias("words")
        )

    windows = transform(
        sequence(lit(1), lit(math.ceil(samples_per_text))), sample_window
    )
    contexts = sampled.select(inline(when(F.size("words") > 0, windows))).distinct()
    return [words for _, words in contexts.orderBy("lot").limit(size).collect()]


def _choose_template(rng: random.Random) -> tuple[str | None, str, tuple[str, ...]]:
    """Return a random ``(kind, template, cue words)`` tuple; ``kind`` is None for non-PII."""
    draw = rng.random()
    if draw < 0.25:
        return None, rng.choice(_NON_PII_TEMPLATES), ()
    if draw < 0.45:
        category = rng.choice(list(_CUED_NON_PII_TEMPLATES))
        return (
            None,
            rng.choice(_CUED_NON_PII_TEMPLATES[category]),
            NON_PII_CUES[category],
        )
    if draw < 0.5:
        lookalike_kind = rng.choice(list(_INVALID_TEMPLATES))
        return (
            None,
            rng.choice(_INVALID_TEMPLATES[lookalike_kind]),
            PII_CUES[lookalike_kind],
        )
    kind = rng.choice(KINDS)
    if _UNAMBIGUOUS_TEMPLATES[kind] and rng.random() < 0.6:
        return kind, rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), ()
    return (
        kind,
        rng.choice(
            _UNAMBIGUOUS_TEMPLATES[kind] + _CUE_DEPENDENT_TEMPLATES.get(kind, ())
        ),
        PII_CUES[kind],
    )


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    def fill_placeholder(char: str) -> str:
        if char == "~":
            return str(rng.randrange(256))
        return rng.choice(
            words if char == "&" else _PLACEHOLDER_ALPHABETS.get(char, char)
        )

    return "".join(map(fill_placeholder, template))


def _with_check_digits(rng: random.Random, kind: str | None, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.6:
        variants = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in variants if passes_luhn(extract_digits(number))
        )
    return value

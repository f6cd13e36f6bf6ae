"""Generate small synthetic source tables with far more data quality issues than real data."""

from __future__ import annotations

import random
from decimal import Decimal

from tests.building import make_extract_metadata

_FIRST_PROVIDER = 5_000_000_000
_SPECIALTIES = [9001, 9002, 9003, 9004, 9005, 9006]
_CATEGORIES = [
    (485, "OFFICE VISIT"),
    (485, "Office Visit"),
    (9100, "OFFICE VISIT"),
    (None, "OFFICE VISIT"),
    (None, "KEYLESS"),
    (461, "OVERRIDDEN"),
    (99, 'O\'BRIEN, "QUOTED" \\ É'),
    (486, "FAMILY"),
    (496, "CHILDREN"),
    (515, "BEHAVIOUR"),
    (9101, "TWO LEVELS"),
    (9102, "SPELLING"),
    (9102, "SPELLING "),
    (9103, "NO LEVEL"),
    (9104, ""),
    (9105, None),
]
_LEVELS = [
    (485, 1),
    (9100, 3),
    (461, 1),
    (461, 2),
    (99, 4),
    (486, 3),
    (496, 2),
    (515, 3),
    (9101, 1),
    (9101, 3),
    (9101, None),
    (9102, 4),
    (9102, 5),
    (None, 2),
]
_PAYERS = ["001", "003", "005", "524", "MLP", "UPG"] * 3 + [
    None,
    "",
    "mlp",
    " 001",
    "1",
    "a/%41",
]
_SCORES = [None, -20, -1, 0, 1, 9, 10, 50, 55, 61, 85, 90, 99, 100, 999]
_QUALITY = [None, "-0.10", "0.00", "0.61", "0.80", "1.00", "9.50", "72.00"]
_AOC = [None, "-5.000", "0.000", "0.004", "0.005", "1.005", "49.995", "100.000"]


def generate_dirty_tables(
    seed: int = 1, num_providers: int = 90
) -> dict[str, list[tuple]]:
    """Generate random rows for every source, with nulls, duplicates and conflicting values."""
    rng = random.Random(seed)
    choice = rng.choice
    provider_ids = [None, -7, *range(_FIRST_PROVIDER, _FIRST_PROVIDER + num_providers)]
    specialty_ids = [*_SPECIALTIES, None, 9999]

    def random_decimal(choices: list[str | None]) -> Decimal | None:
        text = choice(choices)
        return text and Decimal(text)

    def random_metadata() -> tuple:
        return make_extract_metadata(
            choice([1, 4, 7, 9, 10, 12]), choice([0, 0, 29, 30, 100])
        )

    def generate_rows(rows_per_provider: float, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(int(rows_per_provider * num_providers))]
        return rows + rng.sample(rows, len(rows) // 10)

    def skewed_provider_id() -> int | None:
        """Pick a provider ID so that one hot key gets a third of cost rows and some get none."""
        return (
            _FIRST_PROVIDER
            if rng.random() < 1 / 3
            else choice(provider_ids[: len(provider_ids) * 3 // 4])
        )

    return {
        "providers": [
            (_FIRST_PROVIDER, True),
            *generate_rows(
                2,
                lambda: (choice(provider_ids), choice([True, True, True, False, None])),
            ),
        ],
        "provider_specialties": [
            (_FIRST_PROVIDER, _SPECIALTIES[0]),
            *generate_rows(3, lambda: (choice(provider_ids), choice(specialty_ids))),
        ],
        "specialties": [
            (9001, "A"),
            (9001, "B"),
            (9002, ""),
            (9002, None),
            (None, "C"),
        ],
        "specialty_categories": [
            (specialty_id, *category)
            for specialty_id in [*_SPECIALTIES, None]
            for category in rng.choices(_CATEGORIES, k=9)
        ],
        "category_levels": _LEVELS + _LEVELS[:2],
        "cost_scores": generate_rows(
            16,
            lambda: (
                skewed_provider_id(),
                choice(specialty_ids),
                choice(_PAYERS),
                choice(_SCORES),
                *random_metadata(),
            ),
        ),
        "aoc_scores": generate_rows(
            2,
            lambda: (
                choice(provider_ids),
                choice(specialty_ids),
                "PRV",
                random_decimal(_AOC),
                *random_metadata(),
            ),
        ),
        "experience_scores": generate_rows(
            25, lambda: (choice(provider_ids), *choice(_CATEGORIES), choice(_SCORES))
        ),
        "patient_scores": generate_rows(
            1.5, lambda: (choice(provider_ids), choice(_SCORES))
        ),
        "quality_scores": generate_rows(
            1.2, lambda: (choice(provider_ids), random_decimal(_QUALITY))
        ),
        "office_visit_providers": generate_rows(1.5, lambda: (choice(provider_ids),)),
        "quality_detail": generate_rows(
            1.5,
            lambda: (
                choice([None, "", *(f"{n:010d}" for n in range(num_providers)), "7"]),
                choice(provider_ids),
                choice([None, 0, 1, 12]),
                random_decimal(_QUALITY),
                choice(["PRV", "SAF", "prv", "PRV ", "", None]),
            ),
        ),
    }

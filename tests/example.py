"""Test data for five synthetic providers, with manually calculated expected scores."""

from decimal import Decimal

from tests.building import make_extract_metadata

PAYERS = ("001", "003", "005", "524", "MLP", "UPG")

TABLES = {
    "providers": [(1, True), (2, False), (3, True), (4, True), (5, True)],
    "provider_specialties": [(1, 10), (2, 20), (3, 30), (4, 40)],
    "specialties": [(10, "S10"), (20, "S20"), (30, "S30"), (40, "S40")],
    "specialty_categories": [
        (10, 485, "OFFICE VISIT"),
        (10, 163, "CAT 163"),
        (10, 486, "CAT 486"),
        (20, 485, "OFFICE VISIT"),
        (20, 461, "CAT 461"),
        (30, 515, "CAT 515"),
        (30, 701, "CAT 701"),
    ],
    "category_levels": [(485, 1), (163, 2), (486, 3), (461, 1), (515, 3)],
    "cost_scores": [
        (1, 10, "001", 80, *make_extract_metadata(1)),
        (1, 10, "003", 40, *make_extract_metadata(2)),
        (2, 20, "MLP", 60, *make_extract_metadata(1)),
    ],
    "aoc_scores": [(1, 10, "PRV", Decimal("50.000"), *make_extract_metadata(1))],
    "experience_scores": [
        (1, 163, "CAT 163", 70),
        (1, 486, "CAT 486", 90),
        (2, 461, "CAT 461", 9),
        (2, 461, "CAT 461", 85),
        (3, 515, "CAT 515", 60),
    ],
    "patient_scores": [(1, 50), (2, 80)],
    "quality_scores": [(1, Decimal("0.80"))],
    "office_visit_providers": [(1,), (2,), (4,)],
}

# (provider, category, payer) -> composite score.
EXPECTED_SCORES = {
    (1, 163, "001"): 48.79,
    (1, 163, "003"): 40.79,
    (1, 486, "001"): 45.86,
    (1, 486, "003"): 45.86,
    (2, 461, "MLP"): 34.4,
    **{(1, 485, payer): 45.325 for payer in PAYERS},
    **{(2, 485, payer): 34.4 for payer in PAYERS},
    **{(3, 515, payer): 30.305 for payer in PAYERS},
}

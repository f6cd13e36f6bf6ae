"""The standard scoring rules."""

from __future__ import annotations

from decimal import Decimal

from caregrade.spec import Cohort, Gate, LevelOverride, OfficeVisit, Pillar, ScoringSpec

# Each pillar's source table and default for missing scores. The patient source uses 50 as a
# sentinel for too few responses, so 50 is also mapped to the default.
_PILLARS = (
    Pillar("experience", "experience_scores", grain="category"),
    Pillar("quality", "quality_scores", default=Decimal("0.61")),
    Pillar(
        "patient",
        "patient_scores",
        default=Decimal(61),
        remap={Decimal(50): Decimal(61)},
    ),
    Pillar("aoc", "aoc_scores", compare="numeric", decimals=2, default_competes=True),
    Pillar("cost", "cost_scores", grain="payer"),
)

# Weights by care level for experience, quality, patient, aoc and cost.
_WEIGHTS = {
    1: ("0.20", "0.35", "0.15", "0.10", "0.20"),
    2: ("0.35", "0.30", "0.05", "0.10", "0.20"),
    3: ("0.45", "0.45", "0.00", "0.10", "0.00"),
    4: ("0.60", "0.00", "0.25", "0.00", "0.15"),
}

# The pillars required at each care level.
_ELIGIBILITY_RULES = {
    1: Gate(("experience", "quality", "patient", "cost")),
    2: Gate(("experience", "quality", "cost")),
    3: Gate(("experience", "quality")),
    4: Gate(("experience", "patient", "cost"), md_do_only=False),
}

# Family medicine, behavioural health, paediatrics and uncategorised, in order of precedence.
_COHORTS = (
    Cohort("fm", category_keys=tuple(range(486, 496)), top_k=4),
    Cohort("bh", category_keys=(515,)),
    Cohort("peds", category_keys=tuple(range(496, 505)), top_k=4),
    Cohort("uncat", top_k=5),
)

# The standard payer groups.
_PAYERS = ("001", "003", "005", "524", "MLP", "UPG")

# Categories in which providers without an MD or DO degree are scored at level 4.
_LEVEL_OVERRIDE = LevelOverride((99, 102, 148, 166, 266, 304, 461, 485), care_level=4)

STANDARD = ScoringSpec(
    pillars=_PILLARS,
    gates=_ELIGIBILITY_RULES,
    weights={
        level: {
            pillar.name: Decimal(weight)
            for pillar, weight in zip(_PILLARS, row, strict=True)
        }
        for level, row in _WEIGHTS.items()
    },
    payers=_PAYERS,
    cohorts=_COHORTS,
    level_override=_LEVEL_OVERRIDE,
    office_visit=OfficeVisit(485, "OFFICE VISIT"),
    column_order=("aoc", "experience", "patient", "cost", "quality"),
)

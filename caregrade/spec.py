"""The scoring specification: pillars, eligibility rules, weights, payers and cohorts.

Operators do not hard-code scoring constants; they read them from a :class:`ScoringSpec`, which
is validated on construction. The standard rules are in :mod:`caregrade.standard`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql.types import DataType, DecimalType

from caregrade.layout import RESERVED_NAMES
from caregrade.sources.schemas import SCORE_SOURCES, SOURCE_SCHEMAS

# Care level -> pillar name -> weight.
Weights = Mapping[int, Mapping[str, Decimal]]

# Join keys between a pillar's source table and the roster, by grain.
GRAIN_KEYS = {
    "provider": ("provider_id",),
    "specialty": ("provider_id", "specialty_id"),
    "category": ("provider_id", "category_key", "category_name"),
    "payer": ("provider_id", "specialty_id", "payer_group"),
}
COMPARISONS = ("text", "numeric")
WEIGHT_TYPE = DecimalType(3, 2)


class SpecError(ValueError):
    """Raised when a scoring specification is incomplete or inconsistent."""


@dataclass(frozen=True)
class Pillar:
    """One component of the composite score.

    Attributes:
        name: The pillar's column name in the score tables.
        source: The source table that provides its ``score`` column.
        grain: The grain at which the source joins to the roster; a key of :data:`GRAIN_KEYS`.
        default: The fill value for missing scores.
        compare: ``"text"`` orders scores lexicographically, so 9 ranks above 100 and ``0.00``
            does not equal zero; ``"numeric"`` orders them numerically.
        remap: Replacements applied to source scores before any other processing.
        decimals: Decimal places that source scores are rounded to, if any.
        default_competes: Whether missing scores are filled with the default before the
            maximum score is selected, rather than afterwards.
    """

    name: str
    source: str
    grain: str = "provider"
    default: Decimal = Decimal(0)
    compare: str = "text"
    remap: Mapping[Decimal, Decimal] = field(default_factory=dict)
    decimals: int | None = None
    default_competes: bool = False

    def __post_init__(self) -> None:
        prefix = f"pillar {self.name}"
        _require(
            self.source in SCORE_SOURCES,
            f"{prefix}: source must be one of {SCORE_SOURCES}",
        )
        _require(
            self.grain in GRAIN_KEYS,
            f"{prefix}: grain must be one of {tuple(GRAIN_KEYS)}",
        )
        _require(
            self.compare in COMPARISONS,
            f"{prefix}: compare must be one of {COMPARISONS}",
        )
        _require(
            set(self.keys) <= set(SOURCE_SCHEMAS[self.source].names),
            f"{prefix}: {self.source} is not recorded by {self.grain}",
        )
        _require(
            self.decimals is None or self.decimals >= 0,
            f"{prefix}: decimals is negative",
        )
        for value in (self.default, *self.remap, *self.remap.values()):
            _require(
                _fits_type(value, self.value_type),
                f"{prefix}: {value} does not fit {self.value_type.simpleString()}",
            )

    @property
    def keys(self) -> tuple[str, ...]:
        """The join keys between the source and the roster."""
        return GRAIN_KEYS[self.grain]

    @property
    def value_type(self) -> DataType:
        """The data type of the source scores after rounding."""
        data_type = SOURCE_SCHEMAS[self.source]["score"].dataType
        if isinstance(data_type, DecimalType) and self.decimals is not None:
            return DecimalType(data_type.precision, min(data_type.scale, self.decimals))
        return data_type

    @property
    def is_text(self) -> bool:
        """Whether scores are compared and stored as strings."""
        return self.compare == "text"


@dataclass(frozen=True)
class Gate:
    """The requirements a row must meet to be scored at a given care level."""

    required: tuple[str, ...]
    md_do_only: bool = True


@dataclass(frozen=True)
class LevelOverride:
    """Categories scored at a fixed care level for providers known not to be an MD or DO."""

    category_keys: tuple[int, ...]
    care_level: int


@dataclass(frozen=True)
class Cohort:
    """Providers whose office-visit score is the mean of their ``top_k`` highest scores.

    A ``top_k`` of ``None`` includes every score. The one cohort without category keys is the
    fallback for keys that no other cohort lists.
    """

    name: str
    category_keys: tuple[int, ...] = ()
    top_k: int | None = None


@dataclass(frozen=True)
class OfficeVisit:
    """The category whose rows are recomputed from a provider's highest scores."""

    category_key: int
    category_name: str


@dataclass(frozen=True)
class ScoringSpec:
    """The complete scoring configuration.

    Attributes:
        pillars: The score components, in the order used to break ties and list reasons.
        gates: Eligibility rules by care level; other levels are scored only as office visits.
        weights: Pillar weights by care level, as multiples of 0.01 that sum to 1.
        payers: The standard payer groups, assigned to rows that have no payer.
        cohorts: Office-visit cohorts in order of precedence.
        level_override: Categories whose care level depends on the provider's credential.
        office_visit: The category recomputed from a provider's highest scores.
        column_order: Order of the pillar columns in stored tables; defaults to ``pillars`` order.
    """

    pillars: tuple[Pillar, ...]
    gates: Mapping[int, Gate]
    weights: Weights
    payers: tuple[str, ...]
    cohorts: tuple[Cohort, ...]
    level_override: LevelOverride
    office_visit: OfficeVisit
    column_order: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        names = self.pillar_names
        _require(bool(names), "at least one pillar is needed")
        _validate_column_names([*names, *(cohort.name for cohort in self.cohorts)])
        _require(
            not self.column_order or sorted(self.column_order) == sorted(names),
            "column_order must list every pillar once",
        )
        _require(bool(self.weights), "at least one care level needs weights")
        validate_weights(self.weights, names)
        for level, rule in self.gates.items():
            _require(level in self.weights, f"level {level} has a gate but no weights")
            unknown = sorted(set(rule.required) - set(names))
            _require(not unknown, f"level {level} requires unknown pillars {unknown}")
        _require(
            bool(self.payers)
            and all(isinstance(code, str) and code for code in self.payers),
            "payers must be a list of non-empty text codes",
        )
        _require(_all_unique(self.payers), "payers must not repeat")
        _validate_cohorts(self.cohorts)

    @property
    def pillar_names(self) -> tuple[str, ...]:
        """Pillar names in the order of ``pillars``."""
        return tuple(pillar.name for pillar in self.pillars)

    @property
    def stored_pillars(self) -> tuple[Pillar, ...]:
        """Pillars in the order of their columns in stored tables."""
        return tuple(
            self.pillar(name) for name in self.column_order or self.pillar_names
        )

    @property
    def payer_pillars(self) -> tuple[Pillar, ...]:
        """The pillars that vary by payer."""
        return self.pillars_by("payer")

    @property
    def shared_pillars(self) -> tuple[Pillar, ...]:
        """The pillars that are the same for every payer."""
        return self.pillars_by("provider", "specialty", "category")

    @property
    def cohort_names(self) -> tuple[str, ...]:
        """Cohort names in alphabetical order, matching their flag columns."""
        return tuple(sorted(cohort.name for cohort in self.cohorts))

    def pillar(self, name: str) -> Pillar:
        """Return the pillar with the given name."""
        _require(name in self.pillar_names, f"there is no pillar {name}")
        return self.pillars[self.pillar_names.index(name)]

    def pillars_by(self, *grains: str) -> tuple[Pillar, ...]:
        """Return the pillars at any of the given grains."""
        return tuple(pillar for pillar in self.pillars if pillar.grain in grains)

    def with_pillar(self, name: str, **changes: object) -> ScoringSpec:
        """Return a copy with the given attributes of one pillar updated."""
        updated = replace(self.pillar(name), **changes)
        return replace(
            self, pillars=tuple(updated if p.name == name else p for p in self.pillars)
        )

    def with_weights(self, weights: Weights) -> ScoringSpec:
        """Return a copy with the given weights."""
        return replace(self, weights=weights)

    def numeric(self) -> ScoringSpec:
        """Return a copy that compares every pillar numerically."""
        return replace(
            self, pillars=tuple(replace(p, compare="numeric") for p in self.pillars)
        )


def validate_weights(weights: Weights, pillar_names: Iterable[str]) -> None:
    """Validate that each level weights exactly these pillars, in multiples of 0.01 summing to 1."""
    expected = sorted(pillar_names)
    for level, level_weights in weights.items():
        _require(
            sorted(level_weights) == expected,
            f"level {level} must weight exactly {expected}",
        )
        _require(
            all(_fits_type(w, WEIGHT_TYPE) and w >= 0 for w in level_weights.values()),
            f"level {level}: weights must be whole hundredths and not negative",
        )
        total = sum(level_weights.values())
        _require(total == 1, f"level {level}: weights sum to {total}, not 1")


def _validate_column_names(names: list[str]) -> None:
    _require(_all_unique(names), "pillars and cohorts need names of their own")
    for name in names:
        _require(
            bool(re.fullmatch(r"[a-z][a-z0-9_]*", name)),
            f"name {name!r} must be lower-case letters, digits and underscores",
        )
        _require(
            name not in RESERVED_NAMES and not name.endswith(("_missing", "_mean")),
            f"name {name!r} is taken by a column of the score tables",
        )


def _validate_cohorts(cohorts: tuple[Cohort, ...]) -> None:
    _require(
        sum(not cohort.category_keys for cohort in cohorts) == 1,
        "exactly one cohort must have no category keys, to take the remaining providers",
    )
    _require(
        _all_unique([key for cohort in cohorts for key in cohort.category_keys]),
        "a category key may belong to one cohort only",
    )
    for cohort in cohorts:
        _require(
            cohort.top_k is None or cohort.top_k >= 1,
            f"cohort {cohort.name}: top_k below 1",
        )


def _fits_type(value: Decimal, data_type: DataType) -> bool:
    """Return whether an integer or decimal type can represent the value without loss."""
    number = Decimal(value)
    if isinstance(data_type, DecimalType):
        scale = data_type.scale
        limit = 10 ** (data_type.precision - data_type.scale)
    else:
        scale, limit = 0, 2**31
    return number.is_finite() and abs(number) < limit and number == round(number, scale)


def _all_unique(values: Iterable[object]) -> bool:
    items = list(values)
    return len(set(items)) == len(items)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SpecError(message)

"""Brute-force Python reference implementation for verifying the scores of any spec."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

from caregrade.sources.schemas import SOURCE_SCHEMAS
from caregrade.spec import Pillar, ScoringSpec
from tests.building import Tables


def compute_published_rows(tables: Tables, spec: ScoringSpec) -> list[tuple]:
    """Return (provider ID, category key, category name, payer, composite score) tuples."""
    records = {
        name: [dict(zip(SOURCE_SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in tables.items()
    }
    office_visit = spec.office_visit
    published = []
    for provider_id in {row["provider_id"] for row in records["providers"]} - {None}:
        provider_tables = {
            name: [
                row
                for row in rows
                if row.get("provider_id", provider_id) == provider_id
            ]
            for name, rows in records.items()
        }
        scored_rows = [
            (row, _compute_score(row, spec))
            for row in _build_imputed_rows(provider_tables, spec)
            if _is_eligible(row, spec)
        ]
        published += [
            (
                provider_id,
                row["category_key"],
                row["category_name"],
                row["payer_group"],
                score,
            )
            for row, score in scored_rows
            if score is not None and row["category_name"] != office_visit.category_name
        ]
        scores_desc = sorted(
            (score for _, score in scored_rows if score is not None), reverse=True
        )
        if scores_desc and provider_tables["office_visit_providers"]:
            top_k_mean = fmean(scores_desc[: _get_top_k(provider_tables, spec)])
            published += [
                (
                    provider_id,
                    office_visit.category_key,
                    office_visit.category_name,
                    payer,
                    top_k_mean,
                )
                for _credential in {row["is_md_do"] for row, _ in scored_rows}
                for payer in spec.payers
            ]
    return published


def _filter_by_keys(rows: list[dict], target: dict, keys) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[k] is not None and row[k] == target[k] for k in keys)
    ]


def _build_roster(provider_tables: dict, spec: ScoringSpec) -> list[dict]:
    override = spec.level_override
    payers = {row["payer_group"] for row in provider_tables["cost_scores"]} or {None}
    roster = []
    for provider in provider_tables["providers"]:
        for specialty in provider_tables["provider_specialties"]:
            for category in _filter_by_keys(
                provider_tables["specialty_categories"], specialty, ["specialty_id"]
            ):
                level_rows = _filter_by_keys(
                    provider_tables["category_levels"], category, ["category_key"]
                )
                levels = [row["care_level"] for row in level_rows] or [None]
                if provider["is_md_do"] is False and (
                    category["category_key"] in override.category_keys
                ):
                    levels = [override.care_level]
                roster += [
                    {**provider, **category, "care_level": level, "payer_group": payer}
                    for level in levels
                    for payer in payers
                    if category["category_name"]
                ]
    return roster


def _build_imputed_rows(provider_tables: dict, spec: ScoringSpec) -> list[dict]:
    groups: dict[tuple, list[dict]] = {}
    for row in _build_roster(provider_tables, spec):
        key_fields = {
            **row,
            "specialty_id": None,
            "payer_group": row["payer_group"] or None,
        }
        groups.setdefault(tuple(key_fields.items()), []).append(row)

    distinct_rows = set()
    for key, group_rows in groups.items():
        row = dict(key) | {
            p.name: _max_pillar_value(p, group_rows, provider_tables[p.source])
            for p in spec.pillars
        }
        for payer in [row["payer_group"]] if row["payer_group"] else spec.payers:
            distinct_rows.add(tuple({**row, "payer_group": payer}.items()))
    return [dict(items) for items in distinct_rows]


def _max_pillar_value(
    pillar: Pillar, group_rows: list[dict], score_rows: list[dict]
) -> Decimal:
    values = []
    for roster_row in group_rows:
        scores = [
            row["score"] for row in _filter_by_keys(score_rows, roster_row, pillar.keys)
        ] or [None]
        fill_value = pillar.default if pillar.default_competes else None
        values += [
            fill_value if score is None else pillar.remap.get(score, score)
            for score in scores
        ]
    quantum = Decimal(1).scaleb(-getattr(pillar.value_type, "scale", 0))
    non_null_values = [value for value in values if value is not None] or [
        pillar.default
    ]
    rounded = (
        Decimal(value).quantize(quantum, ROUND_HALF_UP) for value in non_null_values
    )
    return max(rounded, key=str if pillar.is_text else None)


def _sign(pillar: Pillar, value: Decimal) -> int:
    operand, zero = (str(value), "0") if pillar.is_text else (value, 0)
    return (operand > zero) - (operand < zero)


def _is_eligible(row: dict, spec: ScoringSpec) -> bool:
    if row["category_name"] == spec.office_visit.category_name:
        return row["is_md_do"] is True
    rule = spec.gates.get(row["care_level"])
    if rule is None or (rule.md_do_only and not row["is_md_do"]):
        return False
    return all(_sign(spec.pillar(name), row[name]) > 0 for name in rule.required)


def _compute_score(row: dict, spec: ScoringSpec) -> float | None:
    weights = spec.weights.get(row["care_level"], {})
    active_weight = sum(
        weight
        for name, weight in weights.items()
        if _sign(spec.pillar(name), row[name])
    )
    weighted_sum = sum(weight * row[name] for name, weight in weights.items())
    return float(weighted_sum / active_weight) if active_weight else None


def _get_top_k(provider_tables: dict, spec: ScoringSpec) -> int | None:
    category_keys = set()
    for specialty in provider_tables["provider_specialties"]:
        categories = _filter_by_keys(
            provider_tables["specialty_categories"], specialty, ["specialty_id"]
        )
        category_keys |= {row["category_key"] for row in categories} or {None}
    unmatched_keys = (category_keys or {None}) - {
        key for c in spec.cohorts for key in c.category_keys
    }
    return next(
        cohort.top_k
        for cohort in spec.cohorts
        if (
            category_keys & set(cohort.category_keys)
            if cohort.category_keys
            else unmatched_keys
        )
    )

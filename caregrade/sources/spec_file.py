"""Read and write scoring specifications as JSON.

A file's top-level keys are the fields of :class:`~caregrade.spec.ScoringSpec`. Any that it
leaves out are taken from the standard rules.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from decimal import Decimal, InvalidOperation
from typing import Any

from caregrade.spec import (
    Cohort,
    Gate,
    LevelOverride,
    OfficeVisit,
    Pillar,
    ScoringSpec,
    SpecError,
)
from caregrade.standard import STANDARD


def parse_spec(text: str) -> ScoringSpec:
    """Build a validated specification from JSON text."""
    try:
        document = json.loads(text, parse_float=Decimal)
    except json.JSONDecodeError as error:
        raise SpecError(f"the specification is not JSON: {error}") from error
    if not isinstance(document, dict):
        raise SpecError("the specification must be a JSON object")

    fields = {"column_order": ()} if "pillars" in document else {}
    for name, section in document.items():
        if name not in _SECTION_PARSERS:
            raise SpecError(
                f"unknown section {name!r}; expected one of {sorted(_SECTION_PARSERS)}"
            )
        try:
            fields[name] = _SECTION_PARSERS[name](section)
        except (AttributeError, InvalidOperation, TypeError, ValueError) as error:
            raise SpecError(f"section {name}: {error}") from error
    return replace(STANDARD, **fields)


def format_spec(spec: ScoringSpec) -> str:
    """A specification as JSON text that :func:`parse_spec` reads back."""
    document = asdict(spec)
    for pillar in document["pillars"]:
        pillar["remap"] = {str(old): new for old, new in pillar["remap"].items()}
    return json.dumps(document, indent=2, default=str)


def fingerprint(spec: ScoringSpec, *context: object) -> str:
    """A short name for these rules and any further JSON values, to recognise stored work by."""
    described = format_spec(spec) + json.dumps(context, sort_keys=True)
    return hashlib.sha256(described.encode()).hexdigest()[:16]


def _make_type_checker(kind: type) -> Callable[[Any], Any]:
    def check(value: Any) -> Any:
        if type(value) is not kind:
            raise TypeError(f"{value!r} is not of type {kind.__name__}")
        return value

    return check


def _make_optional_parser(parse: Callable[[Any], Any]) -> Callable[[Any], Any]:
    return lambda value: None if value is None else parse(value)


def _make_list_parser(parse: Callable[[Any], Any]) -> Callable[[Any], tuple]:
    return lambda items: tuple(map(parse, _make_type_checker(list)(items)))


def _make_map_parser(
    key: Callable[[str], Any], value: Callable[[Any], Any]
) -> Callable[[Any], dict]:
    return lambda entries: {
        key(k): value(v) for k, v in _make_type_checker(dict)(entries).items()
    }


def _make_record_parser(
    kind: type, **parsers: Callable[[Any], Any]
) -> Callable[[Any], Any]:
    def build(entries: Mapping[str, Any]) -> Any:
        unknown = sorted(set(_make_type_checker(dict)(entries)) - set(parsers))
        if unknown:
            raise ValueError(f"unknown fields {unknown}")
        return kind(**{name: parsers[name](value) for name, value in entries.items()})

    return build


_TEXT = _make_type_checker(str)
_INT = _make_type_checker(int)
_FLAG = _make_type_checker(bool)

_SECTION_PARSERS = {
    "pillars": _make_list_parser(
        _make_record_parser(
            Pillar,
            name=_TEXT,
            source=_TEXT,
            grain=_TEXT,
            default=Decimal,
            compare=_TEXT,
            remap=_make_map_parser(Decimal, Decimal),
            decimals=_make_optional_parser(_INT),
            default_competes=_FLAG,
        )
    ),
    "gates": _make_map_parser(
        int,
        _make_record_parser(Gate, required=_make_list_parser(_TEXT), md_do_only=_FLAG),
    ),
    "weights": _make_map_parser(int, _make_map_parser(str, Decimal)),
    "payers": _make_list_parser(_TEXT),
    "cohorts": _make_list_parser(
        _make_record_parser(
            Cohort,
            name=_TEXT,
            category_keys=_make_list_parser(_INT),
            top_k=_make_optional_parser(_INT),
        )
    ),
    "level_override": _make_record_parser(
        LevelOverride, category_keys=_make_list_parser(_INT), care_level=_INT
    ),
    "office_visit": _make_record_parser(
        OfficeVisit, category_key=_INT, category_name=_TEXT
    ),
    "column_order": _make_list_parser(_TEXT),
}

"""Declared schemas of the source tables and the published table.

Sources have no primary key: rows may be duplicated and nearly any column may be null. Each score
keeps its source data type, because the type determines its string representation.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()

EXTRACT_METADATA_COLUMNS = {
    "snapshot_date": DateType(),
    "loaded_at": TimestampNTZType(),
}

SOURCE_SCHEMAS = {
    "providers": build_schema(provider_id=_ID, is_md_do=BooleanType()),
    "provider_specialties": build_schema(provider_id=_ID, specialty_id=_ID),
    "specialties": build_schema(specialty_id=_ID, specialty_code=_TEXT),
    "specialty_categories": build_schema(
        specialty_id=_ID, category_key=_ID, category_name=_TEXT
    ),
    "category_levels": build_schema(category_key=_ID, care_level=_INT),
    "cost_scores": build_schema(
        provider_id=_ID,
        specialty_id=_ID,
        payer_group=_TEXT,
        score=_INT,
        **EXTRACT_METADATA_COLUMNS,
    ),
    "aoc_scores": build_schema(
        provider_id=_ID,
        specialty_id=_ID,
        domain_code=_TEXT,
        score=DecimalType(9, 3),
        **EXTRACT_METADATA_COLUMNS,
    ),
    "experience_scores": build_schema(
        provider_id=_ID, category_key=_ID, category_name=_TEXT, score=_INT
    ),
    "patient_scores": build_schema(provider_id=_ID, score=_INT),
    "quality_scores": build_schema(provider_id=_ID, score=DecimalType(5, 2)),
    "office_visit_providers": build_schema(provider_id=_ID),
    "quality_detail": build_schema(
        npi=_TEXT,
        provider_id=_ID,
        measures=_INT,
        score=DecimalType(5, 2),
        domain_code=_TEXT,
    ),
}

# Headerless extracts: the zero-based position of each declared column.
COLUMN_POSITIONS = {"patient_scores": {"provider_id": 0, "score": 7}}

# Maximum valid score per source. Higher or negative scores are data errors or sentinel values.
SCORE_SCALES = {
    "cost_scores": 100,
    "aoc_scores": 100,
    "experience_scores": 100,
    "patient_scores": 100,
    "quality_scores": 1,
}

DIRECTORY_SOURCES = (
    "providers",
    "provider_specialties",
    "specialties",
    "specialty_categories",
    "category_levels",
)
SCORE_SOURCES = tuple(SCORE_SCALES)
DATED_SOURCES = ("cost_scores", "aoc_scores")
ROSTER_SOURCES = (*DIRECTORY_SOURCES, "cost_scores")
CATEGORY_SOURCES = (*DIRECTORY_SOURCES, *SCORE_SOURCES)
COHORT_SOURCES = (
    "office_visit_providers",
    "provider_specialties",
    "specialty_categories",
)
SCORING_SOURCES = (*CATEGORY_SOURCES, "office_visit_providers")

PUBLISHED_SCHEMA = build_schema(
    provider_id=_ID,
    category_key=_ID,
    category_name=_TEXT,
    payer_group=_TEXT,
    composite_score=DoubleType(),
)

"""Column groups and flag values shared by the score tables."""

CATEGORY_COLUMNS = ("category_key", "category_name")

# Columns that identify a row of pillar scores.
PILLAR_ROW_COLUMNS = (
    "provider_id",
    "is_md_do",
    *CATEGORY_COLUMNS,
    "care_level",
    "payer_group",
)

# Intended unique key of a published score. Conflicting source rows can produce duplicates.
SCORE_KEY = ("provider_id", "category_key", "payer_group")

# Providers are compared with the others scored in the same category for the same payer.
PEER_GROUP = ("category_key", "payer_group")

SCORE = "Score"
NO_SCORE = "No Score"

# Column names that a pillar or cohort may not use. Temporary columns start with "_".
RESERVED_NAMES = frozenset(
    {
        *PILLAR_ROW_COLUMNS,
        "specialty_id",
        "score_flag",
        "missing_points",
        "den",
        "num",
        "score",
    }
)

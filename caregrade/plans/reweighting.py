"""Compare scores before and after a change of weights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caregrade.functions.scores import IS_SCORED, score_row_columns
from caregrade.layout import PILLAR_ROW_COLUMNS
from caregrade.operators import scoring
from caregrade.spec import ScoringSpec


def rescore_with_weights(
    category_scores_df: DataFrame, revised_spec: ScoringSpec
) -> DataFrame:
    """Return each scored row with its current score and its score under the revised weights.

    Weights do not affect pillar values or eligibility, so both scores come from the same row
    and no join is needed.
    """
    scored_df = category_scores_df.filter(IS_SCORED).selectExpr(
        *PILLAR_ROW_COLUMNS,
        *(f"`{name}`" for name in revised_spec.pillar_names),
        "score_flag",
        "score AS old_score",
    )
    assessed_df = scoring.assess_pillars(scored_df, revised_spec, revised_spec.pillars)
    rescored_df = scoring.composite_score(
        scoring.renormalize_weights(assessed_df, revised_spec), revised_spec
    )
    return rescored_df.selectExpr(
        *score_row_columns(revised_spec),
        "old_score",
        "den AS new_den",
        "score AS new_score",
    )

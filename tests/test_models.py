"""Test the models against brute-force references, held-out labels and synthetic patterns."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from caregrade import STANDARD
from caregrade.models import queries
from caregrade.models.anomalies import provider_anomalies
from caregrade.models.credential import predict_credential
from caregrade.models.errors import ConvergenceError
from caregrade.models.experience import predict_experience
from caregrade.models.patient import predict_patient_score
from caregrade.models.segments import provider_segments
from caregrade.sources.readers import read_folder
from tests.building import create_df, source, write_sources
from tests.comparing import assert_same_rows, run_sql_definition, collect_rows, run_sql

CELL_MEANS_SQL = """
    SELECT provider_id, category_key, avg(score) AS value FROM experience_scores
    WHERE provider_id IS NOT NULL AND category_key IS NOT NULL AND score BETWEEN 1 AND 100
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def sources(spark, medium_folder):
    return read_folder(spark, medium_folder)


def sql(statement, folder):
    return run_sql(statement, folder).to_pandas()


def split(pdf):
    labelled = pdf[pdf.label.notna()].astype({"label": float})
    return labelled[~labelled.held_out], labelled[labelled.held_out]


def rmse(predictions, labels):
    return np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2))


def test_adjusted_experience_matches_ten_reference_iterations(spark, mixed_folder):
    cells = sql(CELL_MEANS_SQL, mixed_folder).assign(provider_effect=0.0)
    global_mean = cells.value.mean()
    for _ in range(10):
        for key, effect_col, other_effect_col in (
            ("category_key", "category_effect", "provider_effect"),
            ("provider_id", "provider_effect", "category_effect"),
        ):
            residuals = (cells.value - global_mean - cells[other_effect_col]).groupby(
                cells[key]
            )
            cells[effect_col] = residuals.transform("sum") / (
                residuals.transform("size") + 5
            )

    expected = [
        (
            provider,
            len(group),
            group.value.mean(),
            global_mean + group.provider_effect.iloc[0],
        )
        for provider, group in cells.groupby("provider_id")
    ]
    actual = collect_rows(queries.adjusted_experience(spark, mixed_folder))
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]


class TestPredictions:
    def test_experience_model_outperforms_mean_baseline(self, sources):
        result = predict_experience(sources)
        training, held_out = split(result.rows.toPandas())
        global_mean = training.label.mean()
        baseline = -global_mean + sum(
            held_out[key].map(training.groupby(key).label.mean()).fillna(global_mean)
            for key in ("provider_id", "category_key")
        )
        assert result.held_out_rows == len(held_out) >= 1000
        assert result.baseline_error == pytest.approx(rmse(baseline, held_out.label))
        assert result.error == pytest.approx(rmse(held_out.prediction, held_out.label))
        assert result.error < result.baseline_error

    def test_experience_covers_labelled_and_specialty_mapped_pairs(
        self, spark, dirty_folder
    ):
        predictions_df = queries.predict_experience(spark, dirty_folder)
        expected = run_sql(
            f"""
            SELECT * RENAME (value AS label), (provider_id + category_key) % 5 = 0 AS held_out
            FROM ({CELL_MEANS_SQL})
            NATURAL FULL JOIN (
                SELECT DISTINCT provider_id, category_key
                FROM provider_specialties JOIN specialty_categories USING (specialty_id)
                WHERE provider_id IS NOT NULL AND category_key IS NOT NULL)""",
            dirty_folder,
        )
        assert_same_rows(predictions_df.drop("prediction"), expected)
        assert predictions_df.where(
            "(prediction BETWEEN 1 AND 100) IS NOT TRUE"
        ).isEmpty()

    def test_credential_error_is_within_tolerance_of_min_specialty_baseline(
        self, sources, medium_folder
    ):
        result = predict_credential(sources)
        min_specialty = (
            sql("FROM provider_specialties", medium_folder).groupby("provider_id").min()
        )
        pdf = result.rows.toPandas()
        pdf["lowest"] = pdf.provider_id.map(min_specialty.specialty_id).fillna(-1)
        training, held_out = split(pdf)
        positive_rates = training.groupby("lowest").label.mean()
        baseline = held_out.lowest.map(positive_rates).fillna(training.label.mean())

        assert result.held_out_rows == len(held_out) >= 200
        assert result.baseline_error == pytest.approx(
            rmse(baseline, held_out.label) ** 2
        )
        assert result.error == pytest.approx(
            rmse(held_out.probability, held_out.label) ** 2
        )
        assert result.error <= min(
            result.baseline_error + 0.03, held_out.label.var() * 0.75
        )

    def test_specialty_features_do_not_collide(self, spark):
        is_md_do = {provider: provider % 2 == 0 for provider in range(200)}
        specialty_rows = [
            (provider, 1 if md else 16_385) for provider, md in is_md_do.items()
        ]
        specialty_rows += [(provider, 0) for provider in is_md_do]
        sources = {
            "providers": source(spark, "providers", list(is_md_do.items())),
            "provider_specialties": source(
                spark, "provider_specialties", specialty_rows
            ),
        }
        assert predict_credential(sources).error < 0.01

    def test_credential_fit_raises_when_not_converged(self, sources):
        with pytest.raises(ConvergenceError):
            predict_credential(sources, max_passes=2)

    def test_conflicting_credentials_yield_null_label(self, spark, dirty_folder):
        predictions_df = queries.predict_credential(spark, dirty_folder)
        expected = run_sql(
            """
            SELECT
                provider_id,
                if(count(DISTINCT is_md_do) = 1, any_value(is_md_do), NULL) AS label,
                provider_id % 5 = 0 AS held_out
            FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id""",
            dirty_folder,
        )
        assert_same_rows(predictions_df.drop("probability"), expected)
        assert predictions_df.where(
            "(probability BETWEEN 0 AND 1) IS NOT TRUE"
        ).isEmpty()

    def test_patient_score_error_is_within_tolerance_of_least_squares(
        self, sources, medium_folder
    ):
        result = predict_patient_score(sources)
        pdf = result.rows.toPandas().assign(intercept=1.0)
        tables = ["aoc_scores", "cost_scores", "experience_scores", "quality_scores"]
        for table in tables:
            means = sql(
                f"SELECT provider_id, avg(score) FROM {table} GROUP BY ALL",
                medium_folder,
            )
            pdf[table] = pdf.provider_id.map(dict(means.to_numpy()))
        training, held_out = split(pdf)
        features = ["intercept", *tables]
        fill_values = training[tables].mean()
        coefficients = np.linalg.lstsq(
            training[features].fillna(fill_values), training.label
        )[0]

        assert result.held_out_rows == len(held_out) >= 200
        assert result.baseline_error == pytest.approx(rmse(61, held_out.label))
        assert result.error == pytest.approx(rmse(held_out.prediction, held_out.label))
        assert result.error <= 1.05 * rmse(
            held_out[features].fillna(fill_values) @ coefficients, held_out.label
        )

    def test_placeholder_patient_scores_are_excluded_from_labels(
        self, spark, dirty_folder
    ):
        predictions_df = queries.predict_patient_score(spark, dirty_folder)
        expected = run_sql(
            """
            SELECT DISTINCT provider_id, (
                SELECT avg(_c7) FROM patient_scores
                WHERE _c0 = provider_id AND _c7 BETWEEN 1 AND 100 AND _c7 <> 50) AS label
            FROM providers WHERE provider_id IS NOT NULL""",
            dirty_folder,
        )
        assert_same_rows(predictions_df.select("provider_id", "label"), expected)
        assert predictions_df.where(
            "(prediction BETWEEN 1 AND 100) IS NOT TRUE"
        ).isEmpty()

    @pytest.mark.parametrize(
        ("predict", "table", "column", "tampered"),
        [
            (
                predict_credential,
                "providers",
                "is_md_do",
                "is_md_do != (provider_id % 5 = 0)",
            ),
            (
                predict_patient_score,
                "patient_scores",
                "score",
                "if(provider_id % 5 = 0, 3, score)",
            ),
            (
                predict_experience,
                "experience_scores",
                "score",
                "if((provider_id + category_key) % 5 = 0, 101 - score, score)",
            ),
        ],
    )
    def test_held_out_labels_do_not_leak_into_predictions(
        self, spark, dirty_folder, predict, table, column, tampered
    ):
        original_sources = read_folder(spark, dirty_folder)
        modified_sources = {
            **original_sources,
            table: original_sources[table].withColumn(column, expr(tampered)),
        }
        before = predict(original_sources)
        after = predict(modified_sources)
        assert before.error != after.error
        assert collect_rows(after.rows.drop("label")) == [
            pytest.approx(row, rel=1e-10, abs=1e-8)
            for row in collect_rows(before.rows.drop("label"))
        ]

    @pytest.mark.parametrize(
        ("provider", "estimates"), [(5, (0.5, 61.0, 50.5)), (6, (1.0, 80.0, 30.0))]
    )
    def test_models_handle_zero_or_one_training_row(
        self, spark, tmp_path, provider, estimates
    ):
        tables = {
            "providers": [(provider, True)],
            "patient_scores": [(provider, 80)],
            "quality_scores": [(provider, Decimal("0.50"))],
            "experience_scores": [(provider, 10, None, 30)],
        }
        single_provider_sources = read_folder(spark, write_sources(tmp_path, tables))
        models = (predict_credential, predict_patient_score, predict_experience)
        assert tuple(
            model(single_provider_sources).rows.first()[-1] for model in models
        ) == pytest.approx(estimates)


def test_principal_weights_match_squared_first_component_loadings(spark, mixed_folder):
    profile = run_sql_definition("provider_pillar_profile", mixed_folder).to_pandas()
    pillar_names = sorted(STANDARD.pillar_names)
    features = profile[[f"{name}_mean" for name in pillar_names]]
    _, singular_values, components = np.linalg.svd(
        (features - features.mean()) / features.std()
    )
    explained_variance_ratio = singular_values[0] ** 2 / sum(singular_values**2)
    assert collect_rows(queries.principal_pillar_weights(spark, mixed_folder)) == [
        pytest.approx((name, loading**2, explained_variance_ratio))
        for name, loading in zip(pillar_names, components[0], strict=True)
    ]


class TestSegments:
    def test_segments_converge_with_inertia_no_worse_than_quartiles(
        self, spark, mixed_folder
    ):
        profile = run_sql_definition(
            "provider_pillar_profile", mixed_folder
        ).to_pandas()
        points = profile.set_index("provider_id").sort_index()
        points = (points - points.mean()) / points.std(ddof=0)
        segments = pd.Series(
            dict(collect_rows(queries.provider_segments(spark, mixed_folder)))
        )

        def compute_inertia(labels):
            return (
                ((points - points.groupby(labels).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        assert list(segments.index) == list(points.index)
        assert list(segments.unique()) == [1, 2, 3, 4]
        centroids = points.groupby(segments).mean().to_numpy()
        nearest_segment = ((points.to_numpy()[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1) + 1
        assert (nearest_segment == segments).mean() >= 0.99
        quartiles = pd.qcut(points.sum(axis=1).rank(method="first"), 4, labels=False)
        assert compute_inertia(segments) <= compute_inertia(quartiles)

    @pytest.mark.parametrize(
        ("values", "sizes"),
        [
            ([0.1] * 30 + [2.0, 3.0, 9.0], [30, 1, 1, 1]),
            ([0.1, 7.0] * 6, [6, 6]),
            ([0.1] * 3, [3]),
        ],
    )
    def test_segment_count_is_capped_by_distinct_points(self, spark, values, sizes):
        rows = [
            (provider, value, -value, 61.0) for provider, value in enumerate(values)
        ]
        profile_df = create_df(
            spark, "provider_id long, a double, b double, c double", rows
        )
        result = provider_segments(profile_df)
        segment_by_value = {
            value: segment_id
            for segment_id, value in enumerate(dict.fromkeys(values), start=1)
        }
        assert collect_rows(result.rows) == [
            (provider, segment_by_value[value]) for provider, value in enumerate(values)
        ]
        assert [segment.size for segment in result.segments] == sizes
        assert all(segment.centre["c"] == 0 for segment in result.segments)

    def test_segmentation_raises_when_not_converged(self, spark):
        rows = [(provider, 1.3**provider) for provider in range(40)]
        with pytest.raises(ConvergenceError):
            provider_segments(
                create_df(spark, "provider_id long, a double", rows), max_passes=1
            )


class TestAnomalies:
    def test_injected_outliers_rank_first(self, spark):
        rng = np.random.default_rng(0)
        specialties = [(provider, provider % 2) for provider in range(400)]
        rows = []
        for provider, specialty in specialties:
            latent_factor = rng.normal()
            cost, care = (latent_factor + rng.normal(scale=0.2) for _ in range(2))
            rows.append((provider, 20 + 60 * specialty + 3 * cost, 50 + 3 * care, 61.0))
        injected_profiles = {
            1000: (20.0, 500.0),  # extreme value
            1001: (80.0, 50.0),  # typical only for the other specialty
            1002: (80.0, 50.0),  # same values, but the provider has both specialties
        }
        rows += [
            (provider, *values, 61.0) for provider, values in injected_profiles.items()
        ]
        specialties += [
            (1000, 0),
            (1001, 0),
            (1001, 0),
            (1001, None),
            (1002, 0),
            (1002, 1),
        ]

        schema = (
            "provider_id long, cost_mean double, care_mean double, flat_mean double"
        )
        ranked_df = provider_anomalies(
            create_df(spark, schema, rows),
            source(spark, "provider_specialties", specialties),
            ["cost", "care", "flat"],
        )
        actual = collect_rows(
            ranked_df,
            "anomaly_rank",
            "provider_id",
            "specialty_id",
            "pillar",
            "observed",
        )
        assert actual[:2] == [(1, 1000, 0, "care", 500.0), (2, 1001, 0, "cost", 80.0)]
        [(rank, _, specialty, *_)] = [row for row in actual if row[1] == 1002]
        assert specialty == 1 and rank > 100

    def test_every_profiled_provider_is_ranked_once(self, spark, dirty_folder):
        ranked = queries.provider_anomalies(spark, dirty_folder).toPandas()
        profile = run_sql_definition("provider_pillar_profile", dirty_folder)
        assert sorted(ranked.provider_id) == sorted(profile["provider_id"].to_pylist())
        assert ranked.notna().all(axis=None)
        expected_ranks = ranked.anomaly_score.round(9).rank(
            method="min", ascending=False
        )
        assert list(ranked.anomaly_rank) == list(expected_ranks)

import shlex

import pyarrow.parquet as pq
import pytest

from caregrade import STANDARD, read_release
from caregrade.cli import main
from caregrade.plans.current_costs import CurrentCosts
from caregrade.plans.incremental import open_live_scores_table
from caregrade.sources.exports import read_export
from caregrade.sources.spec_file import parse_spec
from tests.building import to_source_table, make_extract_metadata, write_sources
from tests.comparing import collect_rows, collect_scores
from tests.example import EXPECTED_SCORES, TABLES


@pytest.fixture
def run(spark, example_folder, tmp_path, capsys):
    """Return a CLI runner that expands {data} to the example data and {out} to a temp directory."""

    def run_command(command_line, status=0):
        assert (
            main(shlex.split(command_line.format(data=example_folder, out=tmp_path)))
            == status
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_publish_audit_export_and_revise_weights(spark, run, tmp_path):
    run("publish --input {data} --output {out}/release")
    assert "exists" in run("publish --input {data} --output {out}/release", status=1)
    assert "scores_by_level" in run(
        "audit --release {out}/release --output {out}/audit"
    )
    run("export --release {out}/release --output {out}/export")
    assert collect_scores(read_export(spark, f"{tmp_path}/export")) == pytest.approx(
        EXPECTED_SCORES
    )

    run(
        "revise-weights --table {out}/release/weights --level 2 --as-of 2026-04-01"
        " experience=1 quality=0 patient=0 aoc=0 cost=0"
    )
    run("publish --input {data} --output {out}/release --overwrite")
    revised_scores = collect_scores(
        read_release(spark, f"{tmp_path}/release").published
    )
    assert revised_scores[1, 163, "001"] == pytest.approx(70)

    run("audit --release {out}/release --output {out}/audit --overwrite")
    assert ("60-70", 2, 0) in collect_rows(
        spark.read.parquet(f"{tmp_path}/audit/score_bands")
    )

    refresh_cmd = "refresh --input {data} --table {out}/live --extract-date 2025-12-01"
    run(refresh_cmd)
    run(refresh_cmd + " --weights-of {out}/release")
    assert (
        collect_scores(open_live_scores_table(spark, f"{tmp_path}/live").read())
        == revised_scores
    )


def test_catalog_release_is_listed_restored_and_audited_by_table_names(spark, run):
    spark.sql("CREATE DATABASE shipped")
    run(
        "publish --input {data} --output table:shipped --cost-date 2025-01-01 --make-current"
    )
    first_run_id, *dates = run("releases --release table:shipped").split()
    assert dates == ["aoc_scores=2025-01-01", "cost_scores=2025-01-01"]

    run("restore --input {data} --release table:shipped " + first_run_id)
    assert read_release(spark, "table:shipped").run != first_run_id
    table_args = "table:shipped.raw_scores table:shipped.composite_scores"
    assert "row_count\t\t21" in run(
        "audit --only counts --output {out} --tables " + table_args
    )
    assert "no finished run_9" in run("restore --release table:shipped run_9", status=1)


def test_rejected_candidate_can_be_audited_and_promoted_manually(spark, run, tmp_path):
    write_sources(tmp_path / "in", {**TABLES, "providers": [(1, True)]})
    assert "row_count\t\t0\t23\tTrue\tTrue" in run(
        "gate --input {data} --output {out}/release"
    )
    gate_output = run(
        "gate --input {out}/in --output {out}/release --max-fall 0.5", status=1
    )
    assert (
        "row_count\t\t23\t10\tFalse\tFalse" in gate_output
        and "was not published" in gate_output
    )

    candidate_run_id = run("releases --release {out}/release --candidates").split()[0]
    audit_cmd = (
        "audit --only counts --output {out}/audit --overwrite --release {out}/release"
    )
    assert "row_count\t\t23" in run(audit_cmd)
    assert "row_count\t\t10" in run(f"{audit_cmd} --run {candidate_run_id}")
    run("promote --release {out}/release " + candidate_run_id)
    assert "row_count\t\t10" in run(audit_cmd)


def test_release_spot_checks_ignore_later_source_changes(run, tmp_path):
    write_sources(tmp_path / "in", TABLES)
    run("publish --input {out}/in --output {out}/release")
    write_sources(tmp_path / "in", {**TABLES, "patient_scores": [(2, 40)]})

    drill_down_cmd = "drill-down publish_scores --where category_key=461 "
    assert float(run(drill_down_cmd + "--input {out}/in").split()[-1]) == pytest.approx(
        24.4
    )
    assert float(
        run(drill_down_cmd + "--release {out}/release").split()[-1]
    ) == pytest.approx(34.4)
    lookup_output = run("lookup --release {out}/release --provider 2 --above 0.48")
    assert (
        lookup_output.count("provider\tpublished\t2\t"),
        lookup_output.count("high_score\t"),
    ) == (7, 2)
    assert "only the stages" in run(
        "drill-down tag_cohorts --release {out}/release", status=1
    )
    assert "no finished release" in run(
        "lookup --release {out}/in --provider 2", status=1
    )
    assert "--release" in run("lookup --provider 2", status=1)


def test_history_writes_output(spark, run, tmp_path):
    run("history --input {data} --output {out}/history")
    current_df = spark.read.parquet(f"{tmp_path}/history").filter("valid_to IS NULL")
    assert collect_scores(current_df) == pytest.approx(EXPECTED_SCORES)


def test_single_stage_trace_includes_all_columns(run):
    output_lines = run("trace --input {data} --provider 5 --stage roster").splitlines()
    assert output_lines[1:] == ["roster\t5\tTrue" + "\t" * 15]


def test_export_writes_and_prints_full_manifest(spark, run, tmp_path):
    payers = [f"{'LONG' * 20}{i}" for i in range(50)]
    cost_rows = [(3, 30, payer, 1, *make_extract_metadata(1)) for payer in payers]
    write_sources(
        tmp_path / "in", {**TABLES, "providers": [(3, True)], "cost_scores": cost_rows}
    )
    run("publish --input {out}/in --output {out}/release")
    output = run("export --release {out}/release --output {out}/export")
    assert all(f"{payer}\t1\t1\t" in output for payer in payers)
    manifest_df = spark.read.parquet(f"{tmp_path}/export/_manifest")
    assert collect_rows(manifest_df, "payer_group", "row_count") == [
        (payer, 1) for payer in sorted(payers)
    ]


def test_drill_down_filters_stage_by_column_values(run):
    drill_down_cmd = "drill-down override_level --input {data} "
    output = run(drill_down_cmd + "--where is_md_do=false --where category_key=461")
    assert output.splitlines()[1:] == ["2\tFalse\t20\tS20\t461\tCAT 461\t4"]
    assert run(drill_down_cmd + "--null specialty_id").splitlines()[1:] == [
        "5\tTrue\t\t\t\t\t"
    ]
    assert "no columns ['payer']" in run(drill_down_cmd + "--where payer=001", status=1)


def test_errors_are_reported_without_traceback(run, tmp_path):
    wrong_source_cmd = (
        "validate --input {data} --source providers={data}/specialties.parquet"
    )
    assert "source providers: column provider_id is missing" in run(
        wrong_source_cmd, status=1
    )
    assert "unknown sources" in run(
        "validate --input {data} --source provider=x", status=1
    )

    (tmp_path / "spec.json").write_text('{"payers": []}')
    invalid_spec_cmd = (
        "publish --input {data} --output {out}/release --spec {out}/spec.json"
    )
    assert "payers" in run(invalid_spec_cmd, status=1)
    assert not (tmp_path / "release").exists()


def test_refresh_creates_then_updates_live_table(spark, run, tmp_path):
    for _ in range(2):
        run("refresh --input {data} --table {out}/live --extract-date 2025-02-01")
        assert collect_scores(
            open_live_scores_table(spark, f"{tmp_path}/live").read()
        ) == pytest.approx(EXPECTED_SCORES)


def test_stream_processes_available_landing_files(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        to_source_table("cost_scores", TABLES["cost_scores"]), tmp_path / "in/a.parquet"
    )
    run(
        "stream scores --input {data} --landing {out}/in --workspace {out}/work --available-now"
    )
    live_table = open_live_scores_table(spark, f"{tmp_path}/work/scores")
    assert collect_scores(live_table.read()) == pytest.approx(EXPECTED_SCORES)


def test_merge_costs(spark, run, tmp_path):
    run("merge-costs --delivery {data}/cost_scores.parquet --workspace {out}")
    assert collect_rows(CurrentCosts(spark, str(tmp_path)).read(), "score") == [
        (40,),
        (60,),
        (80,),
    ]


def test_query_writes_result(spark, run, tmp_path):
    run("query load_patient_extract --input {data} --output {out}/patients")
    result_df = spark.read.parquet(f"{tmp_path}/patients")
    assert collect_rows(result_df) == [(1, 50, "61", True), (2, 80, "80", False)]


def test_prints_spec_and_query_list(run):
    assert parse_spec(run("spec")) == STANDARD
    assert "peer_percentiles" in run("queries")


def test_compare_verify_and_revert_stored_runs(spark, run, tmp_path):
    run(
        "publish --input {data} --output {out}/release --cost-date 2025-01-01 --make-current"
    )
    first = read_release(spark, f"{tmp_path}/release")
    run("publish --input {data} --output {out}/release --overwrite")
    second = read_release(spark, f"{tmp_path}/release")

    compare_cmd = "compare --release {out}/release"
    assert "1\t163\t003\tadded" in run(f"{compare_cmd} --old {first.run}")
    assert "<=50\t\t2" in run(f"{compare_cmd} --new {first.run} --bands")
    assert "--old" in run(compare_cmd, status=1)

    run("verify --release {out}/release")
    raw_path = f"{first.run}/raw_scores"
    published_path = f"{second.run}/composite_scores"
    mismatched_runs_cmd = (
        f"verify --tables {{out}}/release/{raw_path} {{out}}/release/{published_path}"
    )
    assert "publication\t1\t163\tCAT 163\t003\trows\t1.0\t0.0" in run(
        mismatched_runs_cmd, status=1
    )

    run("revert --release {out}/release " + first.run)
    assert len(run(f"{compare_cmd} --old {first.run}").splitlines()) == 1

"""Command-line interface. Each command reads its options and calls one library job."""

from __future__ import annotations

import argparse
import csv
import datetime as dt
import logging
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caregrade.audits.inputs import validate_sources
from caregrade.audits.lookups import search_release
from caregrade.audits.release import RELEASE_AUDITS, audit_release
from caregrade.audits.spot_checks import drill_down, drill_down_stage
from caregrade.audits.trace import TRACE_STAGES, select_providers, trace_providers
from caregrade.audits.verification import TOLERANCE, find_release_violations
from caregrade.catalog import QUERIES
from caregrade.models.errors import ConvergenceError
from caregrade.plans import gating, history, incremental, publishing, resuming
from caregrade.plans.current_costs import CurrentCosts
from caregrade.plans.steps import STEPS
from caregrade.reports import changes
from caregrade.session import build_session
from caregrade.sources import exports, releases
from caregrade.sources.readers import (
    SourceError,
    folder_locations,
    read_source,
    read_sources,
)
from caregrade.sources.releases import (
    Release,
    ReleaseWithheld,
    read_release_config,
    read_release,
)
from caregrade.sources.schemas import SCORING_SOURCES, SOURCE_SCHEMAS
from caregrade.sources.spec_file import format_spec, parse_spec
from caregrade.sources.weights import WeightsTable
from caregrade.sources.writers import materialize, write_table
from caregrade.spec import ScoringSpec, Weights
from caregrade.standard import STANDARD
from caregrade.streaming.feeds import read_feed
from caregrade.streaming.intake import CostIngestionJob
from caregrade.streaming.maxima import PillarMaxima
from caregrade.streaming.monitoring import FeedMonitor
from caregrade.streaming.rescoring import LiveScores, ScoreAlerts

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caregrade").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        AnalysisException,
        ConvergenceError,
        OSError,
        ReleaseWithheld,
        ValueError,
    ) as error:
        print(f"caregrade: {error}", file=sys.stderr)
        return 1
    return 0


def _validate(options: Options) -> None:
    """Validate the source schemas and count null keys and duplicates."""
    _show(
        validate_sources(
            read_sources(_get_session(options), _resolve_locations(options))
        )
    )


def _publish(options: Options) -> None:
    """Score the sources and store a release."""
    publishing.publish(
        _get_session(options),
        _resolve_locations(options),
        options.output,
        options.mode,
        make_current=options.make_current,
        hold=options.hold,
        **_recipe_options(options),
    )


def _gate(options: Options) -> None:
    """Score a candidate and publish it unless an audit count drops too far below the current release."""
    spark = _get_session(options)
    locations = _resolve_locations(options)
    release_options = _recipe_options(options)
    try:
        review = gating.publish_gated(
            spark, locations, options.output, options.max_fall, **release_options
        )
    except gating.CandidateRejected as error:
        _show(error.review.comparison)
        raise
    _show(review.comparison)


def _promote(options: Options) -> None:
    """Make a held or rejected candidate the current release."""
    releases.promote(_get_session(options), options.release, options.candidate)


def _releases(options: Options) -> None:
    """List a target's finished runs with their extract dates; the last one is current."""
    spark = _get_session(options)
    list_runs = (
        releases.candidate_runs if options.candidates else releases.release_history
    )
    for run in list_runs(spark, options.release):
        extract_dates = read_release_config(spark, options.release, run).extract_dates
        print(
            run,
            *(f"{source}={date}" for source, date in extract_dates.items()),
            sep="\t",
        )


def _restore(options: Options) -> None:
    """Rescore an earlier run with its original weights and extract dates, and make it current."""
    publishing.restore(
        _get_session(options),
        _resolve_locations(options),
        options.release,
        options.earlier,
    )


def _revert(options: Options) -> None:
    """Roll back to the stored rows of an earlier run, without reading any source."""
    releases.revert(_get_session(options), options.release, options.earlier)


def _compare(options: Options) -> None:
    """Compare the published scores of two stored runs, without reading any source."""
    if not (options.old or options.new):
        raise ValueError(
            "name --old, --new or both; one that is left out is the current release"
        )
    spark = _get_session(options)
    runs = (options.old, options.new)
    old_df, new_df = (
        read_release(spark, options.release, run).published for run in runs
    )
    build_report = (
        changes.band_transitions if options.bands else changes.release_changes
    )
    _write_or_show(build_report(old_df, new_df), options)


def _verify(options: Options) -> None:
    """List the scoring rule violations in a stored release, and fail if there are any."""
    violations_df = materialize(
        find_release_violations(_load_release(options), options.tolerance), "faults"
    )
    _write_or_show(violations_df, options)
    if count := violations_df.count():
        raise ValueError(f"{count} of the release's figures do not follow its rules")


def _history(options: Options) -> None:
    """Backfill the history of each published score, with a validity period for every value."""
    spec = _load_weighted_spec(options)
    spark = _get_session(options)
    history.backfill_history(
        spark, _resolve_locations(options), options.output, options.mode, spec
    )


def _audit(options: Options) -> None:
    """Audit a stored release using its own scoring spec, without reading any source."""
    spark = _get_session(options)
    release = _load_release(options)
    results = audit_release(spark, release, options.output, options.mode, options.only)
    if "counts" in results:
        _show(results["counts"])


def _lookup(options: Options) -> None:
    """Look up stored rows by provider or score threshold, without reading any source."""
    filters = options.provider, _get_filter_values(options), options.above
    _write_or_show(search_release(_load_release(options), *filters), options)


def _drill_down(options: Options) -> None:
    """Show the rows of a scoring stage or stored release that match the given filters."""
    if options.release or options.tables or options.stored_run:
        release = _load_release(options)
        stored_stages = {"raw_scores": release.raw, "publish_scores": release.published}
        if options.stage not in stored_stages:
            raise ValueError(
                f"a stored release has only the stages {' and '.join(stored_stages)}"
            )
        result_df = drill_down(
            stored_stages[options.stage], **_get_filter_values(options)
        )
    else:
        spec = _load_weighted_spec(options)
        required_sources = STEPS[options.stage].sources
        sources = read_sources(
            _get_session(options), _resolve_locations(options), required_sources
        )
        result_df = drill_down_stage(
            sources, options.stage, _get_filter_values(options), spec
        )
    _write_or_show(result_df, options)


def _trace(options: Options) -> None:
    """Show all rows for the selected providers, from the roster to publication."""
    spec = _load_weighted_spec(options)
    sources = read_sources(_get_session(options), _resolve_locations(options))
    providers_df = select_providers(
        sources, options.provider, _get_filter_values(options), spec
    )
    _write_or_show(trace_providers(sources, providers_df, options.stage, spec), options)


def _export(options: Options) -> None:
    """Write a stored release as one folder per payer group, with a manifest."""
    published_df = read_release(_get_session(options), options.release).published
    _show(exports.export_by_payer(published_df, options.output, options.mode))


def _revise_weights(options: Options) -> None:
    """Deactivate one care level's stored weights and add new ones."""
    table = _open_weights_table(options, options.table, _spec(options))
    table.revise(options.level, dict(options.weight), options.as_of)
    _show(table.read().orderBy("care_level", "as_of"))


def _resume(options: Options) -> None:
    """Score in checkpointed stages, reusing those that an earlier attempt completed."""
    spec = _load_weighted_spec(options)
    spark = _get_session(options)
    stages = resuming.run_stages(
        spark, _resolve_locations(options), options.workspace, spec
    )
    _show(resuming.summarize_stages(stages))


def _refresh(options: Options) -> None:
    """Rescore one cost extract's providers in a live table, or all providers if the spec changed."""
    spec = _load_weighted_spec(options)
    spark = _get_session(options)
    sources = read_sources(spark, _resolve_locations(options))
    table = incremental.open_live_scores_table(spark, options.table, options.buckets)
    extract_df = sources["cost_scores"].filter(
        col("snapshot_date") == options.extract_date
    )
    incremental.apply_extract(table, sources, extract_df, spec)


def _merge_costs(options: Options) -> None:
    """Upsert a batch of cost rows into the current costs table."""
    spark = _get_session(options)
    batch_df = read_source(spark, "cost_scores", options.delivery)
    CurrentCosts(spark, options.workspace, options.buckets).merge(batch_df)


def _stream(options: Options) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    spec = _load_weighted_spec(options)
    spark = _get_session(options)
    stream_source = "cost_scores"
    if options.job in ("scores", "alerts"):
        static_names = [name for name in SCORING_SOURCES if name != stream_source]
        job_class = LiveScores if options.job == "scores" else ScoreAlerts
        sources = read_sources(spark, _resolve_locations(options), static_names)
        job = job_class(spark, sources, options.workspace, spec, options.buckets)
    elif options.job == "maxima":
        pillar = spec.pillar(options.pillar)
        stream_source, job = pillar.source, PillarMaxima(
            spark, options.workspace, pillar, options.buckets
        )
    else:
        job = (CostIngestionJob if options.job == "intake" else FeedMonitor)(
            spark, options.workspace
        )
    stream_df = read_feed(
        spark, stream_source, options.landing, options.files_per_batch
    )
    job.start(stream_df, options.available_now).awaitTermination()


def _query(options: Options) -> None:
    """Run a built-in query on a folder of sources."""
    _write_or_show(QUERIES[options.name](_get_session(options), options.input), options)


def _queries(options: Options) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:26} {query.__doc__.splitlines()[0]}")


def _show_spec(options: Options) -> None:
    """Validate a scoring spec and print it in full. Defaults to the standard spec."""
    print(format_spec(_spec(options)))


def _parser() -> argparse.ArgumentParser:
    (
        session_args,
        source_args,
        spec_args,
        weight_args,
        extract_args,
        mode_args,
        output_args,
        bucket_args,
        filter_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(9))
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    session_args.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    source_args.add_argument(
        "--input", metavar="FOLDER", help="holds each <source>.parquet"
    )
    source_args.add_argument(
        "--source",
        metavar="NAME=LOCATION",
        help="a Parquet path or table:<name>",
        **key_value_kwargs,
    )
    spec_args.add_argument(
        "--spec", type=Path, metavar="FILE", help="scoring rules as JSON"
    )
    weights_group = weight_args.add_mutually_exclusive_group()
    weights_group.add_argument(
        "--weights", metavar="TABLE", help="score with a stored weights table"
    )
    weights_group.add_argument(
        "--weights-of", metavar="RELEASE", help="score with a release's weights"
    )
    output_args.add_argument(
        "--output", metavar="LOCATION", help="store the rows, not print them"
    )
    bucket_args.add_argument(
        "--buckets", type=int, metavar="N", help="the key buckets of a new table"
    )
    filter_args.add_argument(
        "--where", metavar="COLUMN=VALUE", help="a value to match", **key_value_kwargs
    )
    filter_args.add_argument(
        "--null",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a column that is null",
    )
    mode_args.add_argument(
        "--overwrite",
        dest="mode",
        action="store_const",
        const="overwrite",
        default="error",
    )
    target_kwargs = {
        "required": True,
        "metavar": "TARGET",
        "help": "a folder or table:<database>",
    }
    date_kwargs = {"type": dt.date.fromisoformat, "metavar": "DATE"}
    provider_kwargs = {"type": int, "action": "append", "default": [], "metavar": "ID"}
    extract_args.add_argument(
        "--cost-date", help="the last cost extract to count", **date_kwargs
    )
    extract_args.add_argument(
        "--aoc-date", help="the last aoc extract to count", **date_kwargs
    )
    extract_args.add_argument(
        "--cohort-flags", metavar="PATH", help="stored flags, not computed ones"
    )
    release_args = _stored_release_parser()

    parser = argparse.ArgumentParser(
        prog="caregrade", description="Score healthcare providers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("validate", _validate, session_args, source_args)

    add_arg = add_command(
        "publish",
        _publish,
        session_args,
        source_args,
        spec_args,
        weight_args,
        extract_args,
        mode_args,
    )
    add_arg("--output", **target_kwargs)
    add_arg(
        "--make-current",
        action="store_true",
        help="let a dated release be the current one",
    )
    add_arg(
        "--hold",
        action="store_true",
        help="store a candidate and leave the current release",
    )

    add_arg = add_command(
        "gate", _gate, session_args, source_args, spec_args, weight_args, extract_args
    )
    add_arg("--output", **target_kwargs)
    add_arg("--max-fall", type=float, default=gating.MAX_ALLOWED_DROP, metavar="SHARE")

    add_arg = add_command("promote", _promote, session_args)
    add_arg("--release", **target_kwargs)
    add_arg("candidate", metavar="RUN", help="a run as releases --candidates lists it")

    add_arg = add_command("releases", _releases, session_args)
    add_arg("--release", **target_kwargs)
    add_arg(
        "--candidates",
        action="store_true",
        help="list the runs that never became current",
    )

    add_arg = add_command("restore", _restore, session_args, source_args)
    add_arg("--release", **target_kwargs)
    add_arg("earlier", metavar="RUN", help="a run as the releases command lists it")

    add_arg = add_command("revert", _revert, session_args)
    add_arg("--release", **target_kwargs)
    add_arg("earlier", metavar="RUN", help="a run as the releases command lists it")

    add_arg = add_command("compare", _compare, session_args, output_args, mode_args)
    add_arg("--release", **target_kwargs)
    add_arg("--old", metavar="RUN", help="an earlier run; default the current one")
    add_arg(
        "--new",
        metavar="RUN",
        help="a later run or a candidate; default the current one",
    )
    add_arg(
        "--bands",
        action="store_true",
        help="count the moves between score bands instead",
    )

    add_arg = add_command(
        "verify", _verify, session_args, release_args, spec_args, output_args, mode_args
    )
    add_arg(
        "--tolerance",
        type=float,
        default=TOLERANCE,
        help="the largest difference to accept",
    )

    add_arg = add_command(
        "history",
        _history,
        session_args,
        source_args,
        spec_args,
        weight_args,
        mode_args,
    )
    add_arg(
        "--output", required=True, metavar="LOCATION", help="a folder or table:<name>"
    )

    add_arg = add_command(
        "audit", _audit, session_args, release_args, spec_args, mode_args
    )
    add_arg("--output", **target_kwargs)
    add_arg(
        "--only",
        action="append",
        choices=RELEASE_AUDITS,
        help="an audit to run; default all",
    )

    add_arg = add_command(
        "lookup",
        _lookup,
        session_args,
        release_args,
        spec_args,
        filter_args,
        output_args,
        mode_args,
    )
    add_arg("--provider", **provider_kwargs)
    add_arg(
        "--above",
        type=float,
        metavar="SCORE",
        help="a threshold on the raw scale, such as 0.9",
    )

    spot_check_parents = (
        session_args,
        source_args,
        spec_args,
        weight_args,
        filter_args,
        output_args,
        mode_args,
    )
    add_arg = add_command("drill-down", _drill_down, release_args, *spot_check_parents)
    add_arg("stage", choices=STEPS, metavar="STAGE", help=f"one of {', '.join(STEPS)}")

    add_arg = add_command("trace", _trace, *spot_check_parents)
    add_arg("--provider", **provider_kwargs)
    add_arg(
        "--stage",
        action="append",
        choices=TRACE_STAGES,
        help="a stage to show; default all",
    )

    add_arg = add_command("export", _export, session_args, mode_args)
    add_arg("--release", **target_kwargs)
    add_arg("--output", required=True, metavar="FOLDER")

    add_arg = add_command("revise-weights", _revise_weights, session_args, spec_args)
    add_arg(
        "--table", required=True, help="<folder>/weights or table:<database>.weights"
    )
    add_arg("--level", required=True, type=int)
    add_arg("--as-of", required=True, **date_kwargs)
    add_arg("weight", nargs="+", type=_parse_weight, metavar="PILLAR=WEIGHT")

    add_arg = add_command(
        "resume", _resume, session_args, source_args, spec_args, weight_args
    )
    add_arg("--workspace", required=True, metavar="FOLDER")

    add_arg = add_command(
        "refresh",
        _refresh,
        session_args,
        source_args,
        spec_args,
        weight_args,
        bucket_args,
    )
    add_arg("--table", required=True, metavar="FOLDER")
    add_arg("--extract-date", required=True, **date_kwargs)

    add_arg = add_command("merge-costs", _merge_costs, session_args, bucket_args)
    add_arg("--delivery", required=True, metavar="LOCATION")
    add_arg("--workspace", required=True, metavar="FOLDER")

    add_arg = add_command(
        "stream",
        _stream,
        session_args,
        source_args,
        spec_args,
        weight_args,
        bucket_args,
    )
    add_arg("job", choices=["scores", "alerts", "intake", "maxima", "monitor"])
    add_arg("--landing", required=True, metavar="FOLDER")
    add_arg("--workspace", required=True, metavar="FOLDER")
    add_arg(
        "--pillar",
        default="experience",
        help="the pillar that the maxima job maintains",
    )
    add_arg("--files-per-batch", type=int, metavar="N")
    add_arg("--available-now", action="store_true", help="stop once caught up")

    add_arg = add_command("query", _query, session_args, output_args, mode_args)
    add_arg("name", choices=QUERIES, metavar="NAME")
    add_arg("--input", required=True, metavar="FOLDER")

    add_command("queries", _queries)
    add_command("spec", _show_spec, spec_args)
    return parser


def _stored_release_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    release_group = parser.add_mutually_exclusive_group()
    release_group.add_argument(
        "--release", metavar="TARGET", help="a folder or table:<database>"
    )
    release_group.add_argument(
        "--tables",
        nargs=2,
        metavar=("RAW", "PUBLISHED"),
        help="two tables scored under --spec",
    )
    parser.add_argument(
        "--run",
        dest="stored_run",
        metavar="RUN",
        help="an earlier run or candidate of --release",
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_weight(text: str) -> tuple[str, Decimal]:
    name, value = _parse_key_value(text)
    try:
        return name, Decimal(value)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{value!r} is not a number") from None


def _get_session(options: Options) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _resolve_locations(options: Options) -> dict[str, str]:
    overrides = dict(options.source)
    unknown_sources = sorted(set(overrides) - set(SOURCE_SCHEMAS))
    if unknown_sources:
        raise SourceError(
            f"unknown sources {unknown_sources}; expected some of {sorted(SOURCE_SCHEMAS)}"
        )
    return {**(folder_locations(options.input) if options.input else {}), **overrides}


def _load_release(options: Options) -> Release:
    if options.release:
        return read_release(_get_session(options), options.release, options.stored_run)
    if options.stored_run or not options.tables:
        raise ValueError(
            "name the release by --release, with or without --run, or by --tables"
        )
    return releases.read_tables(_get_session(options), *options.tables, _spec(options))


def _recipe_options(options: Options) -> dict[str, object]:
    spec = _spec(options)
    flags_path = options.cohort_flags
    extract_dates = {"cost_scores": options.cost_date, "aoc_scores": options.aoc_date}
    return {
        "spec": spec,
        "extract_dates": {
            source: date for source, date in extract_dates.items() if date
        },
        "weights": _resolve_weights(options, spec),
        "cohort_flags": (
            _get_session(options).read.parquet(flags_path) if flags_path else None
        ),
    }


def _get_filter_values(options: Options) -> dict[str, str | None]:
    return {**dict(options.where), **dict.fromkeys(options.null)}


def _spec(options: Options) -> ScoringSpec:
    return (
        parse_spec(options.spec.read_text(encoding="utf-8"))
        if options.spec
        else STANDARD
    )


def _load_weighted_spec(options: Options) -> ScoringSpec:
    spec = _spec(options)
    return spec.with_weights(_resolve_weights(options, spec) or spec.weights)


def _resolve_weights(options: Options, spec: ScoringSpec) -> Weights | None:
    if options.weights_of:
        return read_release_config(
            _get_session(options), options.weights_of
        ).spec.weights
    if options.weights:
        return _open_weights_table(options, options.weights, spec).active_weights()
    return None


def _open_weights_table(
    options: Options, location: str, spec: ScoringSpec
) -> WeightsTable:
    return WeightsTable(_get_session(options), location, spec.pillar_names)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        write_table(df, options.output, options.mode)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    """Print all rows as untruncated TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())

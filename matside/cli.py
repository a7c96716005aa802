"""Command-line interface. Each registered function is a subcommand, and its parameters become the options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from matside.functions.dates import FIRST_SEASON, LAST_SEASON
from matside.operators.metrics import RECENT_BOUTS
from matside.operators.names import resolve_wrestler_names
from matside.plans import analysis, build, prediction
from matside.plans.refresh import CrawlStore, MatchArchive
from matside.plans.resume import SeasonalBuild
from matside.plans.warehouse import MatchWarehouse
from matside.schemas import INPUT_SCHEMAS
from matside.session import get_session
from matside.sources import csv_export, csv_import, release, teams
from matside.sources.scratch import scratch_scope
from matside.sources.tables import read_input, write_table
from matside.streaming import ingest, monitors, runner, tallies

_COMMANDS: dict[str, Callable[..., None]] = {}

# Maps each streaming job to its function and input schema name; None means the input is CSV exports.
_STREAMS = {
    "matches": (ingest.ingest_matches, "match_feed"),
    "bouts": (ingest.extract_bouts, "page_recaptures"),
    "files": (ingest.load_result_files, None),
    "form": (tallies.track_form, "match_feed"),
    "weeks": (tallies.tally_weeks, "match_feed"),
    "counts": (monitors.count_deliveries, "match_feed"),
    "mirrors": (monitors.pair_mirror_rows, "match_feed"),
    "alerts": (monitors.alert_strong_wins, "match_feed"),
    "sessions": (monitors.track_sessions, "page_recaptures"),
}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_raw_matches(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, "raw_matches")


def _coverage(
    spark: SparkSession,
    former_teams: str | None = None,
    team_activity: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> build.Coverage:
    former_teams_df = (
        read_input(spark, former_teams, "former_teams")
        if former_teams
        else teams.former_teams(spark)
    )
    activity_df = (
        read_input(spark, team_activity, "team_activity")
        if team_activity
        else teams.team_activity(spark)
    )
    return build.Coverage(former_teams_df, activity_df, first_season, last_season)


@_command
def build_all(
    spark: SparkSession, pages: str, output: str, **coverage: str | int
) -> None:
    """Build the match dataset from captured pages and write it as CSV by team, by season and in full."""
    build.build_all_matches(
        read_input(spark, pages, "site_pages"), _coverage(spark, **coverage), output
    )


@_command
def publish(
    spark: SparkSession, pages: str, output: str, **coverage: str | int
) -> None:
    """Build the match dataset and publish it as CSV files with readable names."""
    build.publish_dataset_release(
        read_input(spark, pages, "site_pages"), _coverage(spark, **coverage), output
    )


@_command
def audit_release(spark: SparkSession, folder: str, output: str) -> None:
    """Reconcile a release's three export levels by school and season, write OUTPUT/audit, and fail on any mismatch."""
    audit_df = write_table(release.audit_release(spark, folder), f"{output}/audit")
    if mismatch_count := audit_df.filter("NOT agrees").count():
        raise SystemExit(
            f"the levels differ in {mismatch_count} of {audit_df.count()} school seasons; see {output}/audit"
        )


@_command
def build_teams(spark: SparkSession, pages: str, requests: str, output: str) -> None:
    """Build CSV files for the requested teams and seasons only."""
    requests_df = read_input(spark, requests, "crawl_requests")
    build.build_team_matches(
        read_input(spark, pages, "site_pages"), requests_df, output
    )


@_command
def build_seasons(
    spark: SparkSession,
    pages: str,
    output: str,
    stop_after: int | None = None,
    **coverage: str | int,
) -> None:
    """Publish the match dataset one season at a time; rerun to resume an interrupted build."""
    SeasonalBuild(spark, output).run(
        read_input(spark, pages, "site_pages"), _coverage(spark, **coverage), stop_after
    )


@_command
def pages_to_features(
    spark: SparkSession, pages: str, output: str, **coverage: str | int
) -> None:
    """Extract matches from captured pages and write them with their features."""
    analysis.pages_to_features(
        read_input(spark, pages, "site_pages"), _coverage(spark, **coverage), output
    )


@_command
def import_csv(spark: SparkSession, folder: str, output: str) -> None:
    """Load a folder of CSV files into OUTPUT/raw_matches, which other commands accept as --matches."""
    write_table(
        csv_import.assign_seq_in_file_order(analysis.import_csv(spark, folder, output)),
        f"{output}/raw_matches",
    )


@_command
def combine(
    spark: SparkSession,
    output: str,
    matches: str | None = None,
    folder: str | None = None,
    pages: str | None = None,
    **coverage: str | int,
) -> None:
    """Union matches from a table, CSV files and captured pages into OUTPUT/raw_matches, and report their overlap."""
    crawl_inputs = (
        (read_input(spark, pages, "site_pages"), _coverage(spark, **coverage))
        if pages
        else None
    )
    analysis.combine_sources(
        spark,
        output,
        _read_raw_matches(spark, matches) if matches else None,
        folder,
        crawl_inputs,
    )


@_command
def export_csv(
    spark: SparkSession,
    matches: str,
    output: str,
    by: Literal["team", "season", "all"] = "all",
) -> None:
    """Write match rows as CSV by team and season, by season, or as one dataset."""
    writers = {"team": csv_export.write_team_csv, "season": csv_export.write_season_csv}
    writers.get(by, csv_export.write_full_csv)(
        _read_raw_matches(spark, matches), output
    )


@_command
def rewrite_season(spark: SparkSession, matches: str, output: str, season: int) -> None:
    """Overwrite one season of a CSV export partitioned by season."""
    csv_export.write_season_csv(
        _read_raw_matches(spark, matches), output, season=season
    )


@_command
def repair(spark: SparkSession, matches: str, output: str) -> None:
    """Fill missing values in match rows from the opponent's row for the same bout."""
    analysis.repair_matches(_read_raw_matches(spark, matches), output)


@_command
def validate(spark: SparkSession, matches: str, output: str) -> None:
    """Validate match rows and quarantine the invalid ones."""
    analysis.validate_matches(_read_raw_matches(spark, matches), output)


@_command
def prepare(spark: SparkSession, matches: str, output: str) -> None:
    """Write the match table with resolved dates, labels and an index."""
    analysis.prepare_match_table(_read_raw_matches(spark, matches), output)


@_command
def features(spark: SparkSession, matches: str, output: str) -> None:
    """Write every match row with its 19 point-in-time features."""
    analysis.build_features(_read_raw_matches(spark, matches), output)


@_command
def snapshot(spark: SparkSession, folder: str, output: str) -> None:
    """Audit a folder of CSV files and write a snapshot of every wrestler's metrics."""
    analysis.csv_to_snapshot(spark, folder, output)


@_command
def scout(
    spark: SparkSession,
    matches: str,
    pairings: str,
    output: str,
    recent_bouts: int = RECENT_BOUTS,
) -> None:
    """Write the wrestler's metrics and recent form before each scheduled bout."""
    analysis.scout_pairings(
        _read_raw_matches(spark, matches),
        read_input(spark, pairings, "pairings"),
        output,
        recent_bouts,
    )


@_command
def profiles(spark: SparkSession, matches: str, output: str) -> None:
    """Publish one JSON document per wrestler."""
    analysis.publish_profiles(_read_raw_matches(spark, matches), output)


@_command
def refresh_crawl(
    spark: SparkSession,
    store: str,
    pages: str | None = None,
    captures: str | None = None,
    **coverage: str | int,
) -> None:
    """Initialise a crawl store from --pages, merge --captures into it, and refresh its match rows."""
    crawl_store = CrawlStore(spark, store)
    if pages:
        crawl_store.load(read_input(spark, pages, "site_pages"))
    if captures:
        crawl_store.merge_captures(read_input(spark, captures, "page_recaptures"))
    crawl_store.refresh_matches(_coverage(spark, **coverage))


@_command
def refresh_archive(
    spark: SparkSession, store: str, matches: str | None = None, feed: str | None = None
) -> None:
    """Initialise an archive from --matches, merge --feed into it, and refresh its feature table."""
    archive = MatchArchive(spark, store)
    archive.load(_read_raw_matches(spark, matches) if matches else None)
    if feed:
        archive.merge_feed(read_input(spark, feed, "match_feed"))
    archive.refresh_features()


@_command
def load_warehouse(
    spark: SparkSession, store: str, matches: str | None = None, feed: str | None = None
) -> None:
    """Load the warehouse's school, event, bout and result tables from --matches, and apply --feed to them."""
    warehouse = MatchWarehouse(spark, store)
    if matches:
        warehouse.load_archive(_read_raw_matches(spark, matches))
    if feed:
        warehouse.apply_feed(read_input(spark, feed, "match_feed"))


@_command
def backtest(
    spark: SparkSession, matches: str, output: str, first_season: int, last_season: int
) -> None:
    """Run a walk-forward backtest of the outcome model and write the results to OUTPUT/metrics."""
    metrics_df = prediction.backtest_outcome_model(
        _read_raw_matches(spark, matches), output, first_season, last_season
    )
    write_table(metrics_df, f"{output}/metrics")


@_command
def train(spark: SparkSession, matches: str, output: str, cutoff: date) -> None:
    """Train the outcome model on bouts before the cutoff date."""
    prediction.train_pairing_model(_read_raw_matches(spark, matches), output, cutoff)


@_command
def predict(
    spark: SparkSession, matches: str, pairings: str, output: str, cutoff: date
) -> None:
    """Predict bouts scheduled on or after the cutoff date, using the model that train saved in OUTPUT."""
    prediction.score_pairings(
        read_input(spark, pairings, "pairings"),
        _read_raw_matches(spark, matches),
        output,
        cutoff,
    )


@_command
def forecast_duals(
    spark: SparkSession, matches: str, output: str, season: int, day: date
) -> None:
    """Forecast every school's dual meets against its rivals, using the model that train saved in OUTPUT."""
    prediction.forecast_dual_meets(
        _read_raw_matches(spark, matches), output, season, day
    )


@_command
def forecast_championships(spark: SparkSession, matches: str, output: str) -> None:
    """Seed a knockout bracket per season and weight class, and compute each entrant's probabilities by round."""
    prediction.forecast_championships(_read_raw_matches(spark, matches), output)


@_command
def similar(spark: SparkSession, matches: str, output: str, count: int = 10) -> None:
    """Find each wrestler's nearest neighbours by record, form and schedule."""
    prediction.find_similar_wrestlers(_read_raw_matches(spark, matches), output, count)


@_command
def resolve_names(
    spark: SparkSession, matches: str, pairings: str, output: str
) -> None:
    """Resolve the free-text name in each pairing to candidate wrestler ids."""
    candidates_df = resolve_wrestler_names(
        read_input(spark, pairings, "pairings"), _read_raw_matches(spark, matches)
    )
    write_table(candidates_df, f"{output}/candidates")


@_command
def stream(
    spark: SparkSession,
    job: Literal[*_STREAMS],
    folder: str,
    output: str,
    matches: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job on files that land in a folder, either once or at a trigger interval such as '1 minute'."""
    function, schema_name = _STREAMS[job]
    if schema_name:
        stream_df = runner.read_parquet_stream(
            spark, folder, INPUT_SCHEMAS[schema_name]
        )
    else:
        stream_df = csv_import.scan_lines(
            spark, runner.create_rate_limited_reader(spark), folder
        )
        function = partial(function, folder=folder)
    if "raw" in inspect.signature(function).parameters:
        if not matches:
            raise SystemExit(
                f"the {job} job starts from the archive, so it needs --matches"
            )
        function = partial(function, raw=_read_raw_matches(spark, matches))
    runner.start(function, stream_df, output, every).awaitTermination()


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., object]
) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            _add_options(parser, _coverage)
            continue
        annotation = parameter.annotation
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={int: int, int | None: int, date: date.fromisoformat}.get(
                annotation, str
            ),
            choices=get_args(annotation) if get_origin(annotation) is Literal else None,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="matside", description="Jobs for head-to-head match data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    options = vars(parser.parse_args(argv))
    spark = get_session()
    with scratch_scope(spark):
        _COMMANDS[options.pop("command")](spark, **options)

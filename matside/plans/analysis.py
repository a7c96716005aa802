"""Jobs that validate, prepare and analyze the match dataset and write the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.functions.results import is_complete
from matside.operators import assemble, audit, prepare, repair, sketches
from matside.operators.features import match_features
from matside.operators.metrics import (
    RECENT_BOUTS,
    compute_form_before_bouts,
    compute_snapshot_before_bouts,
    wrestler_snapshot,
)
from matside.operators.reports import build_wrestler_profiles
from matside.operators.skew import index_rows
from matside.plans.build import Coverage, materialize_page_rows, quarantine_pages
from matside.schemas import INPUT_SCHEMAS, MATCH_COLUMNS, require_columns
from matside.session import run_together
from matside.sources import files
from matside.sources.csv_import import (
    FILE_ORDER,
    assign_seq_in_file_order,
    read_matches_csv,
)
from matside.sources.scratch import materialize
from matside.sources.tables import write_table


def _require_match_columns(raw: DataFrame) -> DataFrame:
    return require_columns(raw, INPUT_SCHEMAS["raw_matches"], "match rows").select(
        *MATCH_COLUMNS, "seq"
    )


def import_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of CSV files into ``output/matches``, writing rejected rows to ``output/quarantine``."""
    loaded = read_matches_csv(spark, folder)
    matches, _ = run_together(
        spark,
        lambda: write_table(loaded.matches, f"{output}/matches"),
        lambda: write_table(loaded.rejects, f"{output}/quarantine"),
    )
    return matches


def _build_crawled_matches(
    pages: DataFrame, coverage: Coverage, output: str
) -> DataFrame:
    page_rows = materialize_page_rows(pages)
    quarantine_pages(page_rows, output)
    return index_rows(
        materialize(coverage.matches(page_rows), "matches"),
        ["wrestler_id", *assemble.PAGE_ORDER],
        "seq",
    )


def combine_sources(
    spark: SparkSession,
    output: str,
    archive: DataFrame | None = None,
    folder: str | None = None,
    crawl: tuple[DataFrame, Coverage] | None = None,
) -> DataFrame:
    """Union the rows of an archive, a folder of CSV files and a crawl into ``output/raw_matches``, in that order.

    At least one source is required. The table has a ``source`` and a unique ``seq``, so downstream jobs can read it.
    ``output/overlap`` counts the rows that sources share. Rejected rows go under ``output/files`` and ``output/crawl``.
    """
    loaders = {}
    if archive is not None:
        loaders["archive"] = lambda: archive
    if folder is not None:
        loaders["files"] = lambda: assign_seq_in_file_order(
            import_csv(spark, folder, f"{output}/files")
        )
    if crawl is not None:
        loaders["crawl"] = lambda: _build_crawled_matches(*crawl, f"{output}/crawl")
    if not loaders:
        raise ValueError("give an archive, a folder of CSV files or a crawl")
    target = f"{output}/raw_matches"
    if archive is not None and files.reads_from_folder(archive, target):
        raise ValueError(
            f"{target} is the archive itself, which would be replaced before it is read"
        )
    sources = dict(zip(loaders, run_together(spark, *loaders.values())))
    combined = write_table(assemble.union_in_order(**sources), target)
    write_table(assemble.compute_source_overlap(combined), f"{output}/overlap")
    return combined


def repair_matches(raw: DataFrame, output: str) -> DataFrame:
    """Fill missing values from mirror rows and write the result to ``output/matches``.

    Rows completed by the repair are also written to ``output/completed``, and rows that still have missing values to
    ``output/incomplete``.
    """
    repaired = repair.repair_from_mirror_rows(_require_match_columns(raw)).select(
        "seq", *MATCH_COLUMNS, "filled"
    )
    repaired = write_table(repaired, f"{output}/matches")
    run_together(
        raw.sparkSession,
        lambda: write_table(
            repaired.filter(is_complete() & (F.size("filled") > 0)),
            f"{output}/completed",
        ),
        lambda: write_table(repaired.filter(~is_complete()), f"{output}/incomplete"),
    )
    return repaired


def validate_matches(raw: DataFrame, output: str) -> DataFrame:
    """Write valid rows to ``output/sound`` and invalid rows to ``output/quarantine``.

    Writes violation counts per rule to ``output/rule_counts`` and returns one row per rule violation.
    """
    checked = materialize(audit.check_rules(_require_match_columns(raw)), "checked")
    violations = checked.select(
        "seq", F.explode("broken_rules").alias("rule"), "wrestler_id", "season"
    )
    run_together(
        raw.sparkSession,
        lambda: write_table(
            checked.filter("size(broken_rules) = 0").drop("broken_rules"),
            f"{output}/sound",
        ),
        lambda: write_table(
            checked.filter("size(broken_rules) > 0"), f"{output}/quarantine"
        ),
        lambda: write_table(
            violations.groupBy("rule").agg(F.count("*").alias("match_rows")),
            f"{output}/rule_counts",
        ),
    )
    return violations


def prepare_match_table(raw: DataFrame, output: str) -> DataFrame:
    """Write the dated and indexed rows to ``output/matches``, and list rows without a date in ``output/undated``."""
    raw = _require_match_columns(raw)
    undated = raw.filter(prepare.match_date().isNull()).select(
        "seq", "wrestler_id", "season", "date_text"
    )
    matches, _ = run_together(
        raw.sparkSession,
        lambda: write_table(prepare.prepare_matches(raw), f"{output}/matches"),
        lambda: write_table(undated, f"{output}/undated"),
    )
    return matches


def build_features(raw: DataFrame, output: str) -> DataFrame:
    """Write every scraped row with its date and its 19 features to ``output/features``."""
    return write_table(
        match_features(prepare.project_matches(_require_match_columns(raw))),
        f"{output}/features",
    )


def pages_to_features(pages: DataFrame, coverage: Coverage, output: str) -> DataFrame:
    """Build ``output/features`` from crawled pages. Also writes ``output/matches`` and ``output/quarantine``."""
    page_rows = materialize_page_rows(pages)

    def write_matches() -> DataFrame:
        matches = materialize(coverage.matches(page_rows), "matches")
        return write_table(
            assemble.assign_seq_by_page_order(matches), f"{output}/matches"
        )

    raw, _ = run_together(
        pages.sparkSession, write_matches, lambda: quarantine_pages(page_rows, output)
    )
    return build_features(raw, output)


def csv_to_snapshot(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Import a folder of CSV files, audit the rows and write every wrestler's metrics to ``output/snapshot``.

    Audit results go to ``output/column_profile`` and ``output/duplicates``. Duplicates are counted, not removed.
    """
    raw = import_csv(spark, folder, output)
    snapshot, *_ = run_together(
        spark,
        lambda: write_table(
            wrestler_snapshot(prepare.project_matches(raw), order=FILE_ORDER),
            f"{output}/snapshot",
        ),
        lambda: write_table(audit.profile_columns(raw), f"{output}/column_profile"),
        lambda: write_table(audit.count_duplicate_rows(raw), f"{output}/duplicates"),
    )
    return snapshot


def scout_pairings(
    raw: DataFrame, pairings: DataFrame, output: str, recent_bouts: int = RECENT_BOUTS
) -> DataFrame:
    """Write the wrestler's point-in-time metrics before each planned bout, and return the snapshot table.

    ``output/snapshot`` has every metric per wrestler and date, ``output/form`` has each pairing's form over several
    windows, and ``output/undated`` lists the pairings that cannot be evaluated because they have no date.
    """
    matches = prepare.project_matches(_require_match_columns(raw))
    pairings = require_columns(pairings, INPUT_SCHEMAS["pairings"], "pairings")
    planned_bouts = pairings.selectExpr(
        "pairing_id", "wrestler_id", "opponent_id", "bout_date AS cutoff"
    )
    snapshot, *_ = run_together(
        raw.sparkSession,
        lambda: write_table(
            compute_snapshot_before_bouts(matches, planned_bouts, recent_bouts),
            f"{output}/snapshot",
        ),
        lambda: write_table(
            compute_form_before_bouts(matches, planned_bouts), f"{output}/form"
        ),
        lambda: write_table(pairings.filter("bout_date IS NULL"), f"{output}/undated"),
    )
    return snapshot


def publish_profiles(raw: DataFrame, output: str) -> DataFrame:
    """Write one JSON line per wrestler to ``output/profiles``, and return the documents read back from it."""
    unused_columns = (
        "date_text",
        "event",
        "result_type",
        "score",
        "opponent",
        "opponent_school",
    )
    profiles = build_wrestler_profiles(
        materialize(
            prepare.clean_matches(_require_match_columns(raw)).drop(*unused_columns),
            "clean",
        )
    )
    profiles.write.mode("overwrite").json(f"{output}/profiles")
    return raw.sparkSession.read.schema(profiles.schema).json(
        files.escape_glob(f"{output}/profiles")
    )


def estimate_opponents(raw: DataFrame, output: str) -> DataFrame:
    """Estimate distinct opponents at every rollup level from one sketch per school and season.

    The sketches are written to ``output/opponent_summaries``.
    """
    return sketches.estimate_distinct_opponents(
        write_table(
            sketches.build_opponent_sketches(raw), f"{output}/opponent_summaries"
        )
    )

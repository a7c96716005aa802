"""Tests for streaming jobs with late-arriving data, corrections, restarts and mid-batch failures."""

from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matside.queries import streams
from matside.schemas import INPUT_SCHEMAS
from matside.sources.csv_import import scan_lines
from matside.sources.landing import land_files
from matside.streaming import ingest, monitors, runner, tallies
from tests.brute_force import Crawl, get_accepted_records, get_latest_good_captures
from tests.compare import assert_same_rows, load
from tests.samples import (
    HEADER,
    BASE_TIMESTAMP,
    make_bout_row,
    make_capture,
    make_input_df,
    make_match,
    make_feed_message,
    with_seq,
    make_profile_page,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that appends source rows and runs a job from its checkpoint over all available data."""

    def append_and_run(job, table_name, *rows):
        make_input_df(spark, table_name, list(rows)).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        stream_df = runner.read_parquet_stream(
            spark, str(tmp_path / "inbox"), INPUT_SCHEMAS[table_name]
        )
        runner.start(job, stream_df, output).awaitTermination()

    return append_and_run


def test_retrying_partially_failed_batch_writes_no_duplicates(
    spark, deliver, output, monkeypatch
):
    def fail_on_quarantine(df, table_path, batch_id):
        if table_path.endswith("quarantine"):
            raise OSError("disk full")
        runner.append_batch(df, table_path, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "append_batch", fail_on_quarantine)
        deliver(
            ingest.ingest_matches,
            "match_feed",
            make_feed_message(1),
            make_feed_message(2, score=""),
            make_feed_message(3, date_text="2/30"),
        )
    deliver(
        ingest.ingest_matches,
        "match_feed",
        make_feed_message(1),
        make_feed_message(4),
        make_feed_message(5, score="7-1"),
    )
    assert sorted(
        row.score for row in ingest.read_ingested_matches(spark, output).collect()
    ) == ["6-1", "7-1"]
    quarantined_rows = spark.read.parquet(f"{output}/quarantine").collect()
    assert sorted(row.reason for row in quarantined_rows) == ["bad_date", "incomplete"]


def test_form_republishes_only_changed_wrestlers(spark, deliver, output):
    job = partial(
        tallies.track_form,
        raw=make_input_df(
            spark, "raw_matches", with_seq([make_match(), make_match(wrestler_id=2)])
        ),
    )
    deliver(job, "match_feed", make_feed_message(1, date_text="9/1", result="L"))
    form_table = tallies.get_form_table(spark, output)
    assert form_table.changed_keys(since=1).collect() == [(1,)]
    assert sorted(
        form_table.read().select("wrestler_id", "matches", "win_streak").collect()
    ) == [(1, 2, 1), (2, 1, 1)]


def test_newer_empty_page_removes_bouts_and_stale_capture_does_not_restore_them(
    spark, deliver, output
):
    page_with_bout = make_profile_page(1, {2024: [make_bout_row()]})
    empty_page = make_profile_page(1, {2024: []})
    deliver(ingest.extract_bouts, "page_recaptures", make_capture(1, page_with_bout))
    assert ingest.read_extracted_bouts(spark, output).count() == 1
    deliver(
        ingest.extract_bouts, "page_recaptures", make_capture(2, empty_page, minutes=9)
    )
    deliver(
        ingest.extract_bouts,
        "page_recaptures",
        make_capture(3, page_with_bout, minutes=5),
    )
    assert ingest.read_extracted_bouts(spark, output).isEmpty()


def test_late_fetch_merges_two_sessions(spark, deliver, output):
    page = make_profile_page(1, {2024: []})
    sessions_table = monitors.get_sessions_table(spark, output)
    deliver(
        monitors.track_sessions,
        "page_recaptures",
        make_capture(1, page),
        make_capture(2, page, minutes=60),
    )
    assert sessions_table.read().count() == 2
    deliver(
        monitors.track_sessions,
        "page_recaptures",
        make_capture(3, page, minutes=30, http_status=401),
    )
    assert sessions_table.read().collect() == [
        (
            "odd-worker",
            BASE_TIMESTAMP,
            BASE_TIMESTAMP.replace(hour=13),
            3,
            1,
            BASE_TIMESTAMP.replace(minute=30),
        )
    ]


def test_empty_stream_preserves_initial_state(spark, tmp_path):
    input_dir = write_tables(tmp_path, raw_matches=with_seq([make_match()]))
    assert streams.stream_wrestler_form(spark, input_dir).select(
        "wrestler_id", "matches"
    ).collect() == [(1, 1)]
    assert streams.stream_mirror_pairs(spark, input_dir).isEmpty()
    assert streams.stream_crawl_sessions(spark, input_dir).isEmpty()


def test_streamed_bouts_match_latest_captures(spark, data_dir):
    latest_captures = get_latest_good_captures(load(data_dir, "page_recaptures"))
    expected = [
        bout | {"capture_id": latest_captures[bout["url"]]["capture_id"]}
        for bout in Crawl(list(latest_captures.values())).bouts
    ]
    assert_same_rows(streams.stream_extract_matches(spark, data_dir), expected)


def test_stream_quarantines_rejected_files(spark, tmp_path, output):
    content_by_path = {
        "null.csv": None,
        "other.csv": "Rank,Team\n1,Lake State\n",
        "short.csv": f"{HEADER}\n2024,11/05\n",
    }
    result_files = [
        {"file_path": path, "content": content}
        for path, content in content_by_path.items()
    ]
    landing_dir = tmp_path / "inbox"
    land_files(make_input_df(spark, "result_files", result_files), str(landing_dir))
    lines_df = scan_lines(
        spark, runner.create_rate_limited_reader(spark), str(landing_dir)
    )
    for file_name in ("no bytes.csv", "é 5% + [later].csv"):
        (landing_dir / file_name).touch()
        runner.start(
            partial(ingest.load_result_files, folder=str(landing_dir)), lines_df, output
        ).awaitTermination()
    assert sorted(
        spark.read.parquet(f"{output}/quarantine")
        .select("file_path", "reason")
        .collect()
    ) == [
        ("no bytes.csv", "empty_file"),
        ("null.csv", "empty_file"),
        ("other.csv", "bad_header"),
        ("short.csv", "wrong_field_count"),
        ("é 5% + [later].csv", "empty_file"),
    ]
    assert ingest.read_season_totals(spark, output).isEmpty()


def test_every_landed_file_is_loaded_once(spark, data_dir):
    records_by_season = defaultdict(list)
    for record in get_accepted_records(load(data_dir, "result_files")):
        records_by_season[record["season"]].append(record)
    expected = [
        {
            "season": season,
            "files": len({row["file_path"] for row in rows}),
            "match_rows": len(rows),
            "wrestlers": len({row["wrestler_id"] for row in rows}),
            "wins": sum(row["result"] == "W" for row in rows),
        }
        for season, rows in records_by_season.items()
    ]
    assert_same_rows(streams.stream_result_files(spark, data_dir), expected)


def test_batch_rewrites_only_affected_sessions(spark, deliver, output):
    page = make_profile_page(1, {2024: []})
    sessions_table = monitors.get_sessions_table(spark, output)
    deliver(
        monitors.track_sessions,
        "page_recaptures",
        *(make_capture(hour, page, minutes=60 * hour) for hour in range(5)),
    )
    previous_version = sessions_table.version
    deliver(
        monitors.track_sessions,
        "page_recaptures",
        make_capture(8, page, minutes=-5),
        make_capture(9, page, minutes=245),
    )
    assert [
        row.fetches for row in sessions_table.changed_rows(previous_version).collect()
    ] == [2, 2]
    assert [row.fetches for row in sorted(sessions_table.read().collect())] == [
        2,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("job", [tallies.track_form, tallies.tally_weeks])
def test_batch_prunes_unaffected_season_partitions(spark, deliver, output, job):
    deliver(job, "match_feed", make_feed_message(1, season=2015), make_feed_message(2))
    # Corrupt the earlier season's partition so that any read of it fails.
    corrupted_file_sizes = [
        path.write_text("unreadable")
        for path in Path(output).glob("archive/**/season=2015/*.parquet")
    ]
    deliver(
        job,
        "match_feed",
        make_feed_message(3, hours=1, result_type="FALL"),
        make_feed_message(4, date_text="11/04"),
    )
    assert corrupted_file_sizes
    if job is tallies.track_form:
        assert tallies.get_form_table(spark, output).read().collect() == [
            (1, 3, date(2023, 11, 5), 1.0, 1.0, 3, 0)
        ]
    else:
        weekly_rows = sorted(tallies.read_weekly_results(spark, output).collect())
        assert [row[2:] for row in weekly_rows] == [(1, 1, 0, 0), (2, 2, 0, 1)]


def test_mirror_pairing_distributes_skewed_key_across_tasks(
    spark, deliver, output, many_files
):
    hot_key_messages = [
        make_feed_message(feed_id, hours=feed_id / 100) for feed_id in range(300)
    ]
    mirror_messages = [
        make_feed_message(1_000 + hours, hours=hours, wrestler_id=2, opponent_id=1)
        for hours in (-48, 0, 1, 2, 52)
    ]
    deliver(
        monitors.pair_mirror_rows, "match_feed", *hot_key_messages, *mirror_messages
    )
    rows_per_task = [
        row[1]
        for row in monitors.read_mirror_pairs(spark, output)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 901 and max(rows_per_task) < 450

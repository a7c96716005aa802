"""Test CSV round trips and compare imports with Python's built-in CSV reader."""

import random
import re
from collections import Counter

import pytest

from matside.operators.assemble import union_matches
from matside.queries import exchange, wrestlers_sql
from matside.schemas import CSV_HEADER, MATCH_COLUMNS, SchemaError
from matside.session import session_settings
from matside.sources import csv_export, csv_import, quoted_lines
from matside.sources.landing import land_files
from matside.sources.tables import read_table
from tests import samples
from tests.brute_force import Crawl, get_accepted_records, csv_records
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    load,
    select_columns,
    get_executed_plan,
    run_sql,
    written_plans,
)


def expected_round_trip_rows(rows):
    return [
        {name: None if row[name] == "" else row[name] for name in MATCH_COLUMNS}
        for row in rows
    ]


def with_group_row_numbers(rows, group_keys, output_column):
    counts, result = Counter(), []
    for row in expected_round_trip_rows(sorted(rows, key=lambda row: row["seq"])):
        key = tuple(row[column] for column in group_keys)
        result.append(row | {output_column: counts[key]})
        counts[key] += 1
    return result


def test_team_csv_round_trip_preserves_order(spark, data_dir):
    expected = with_group_row_numbers(
        load(data_dir, "raw_matches"), ["wrestler_school", "season"], "record_no"
    )
    assert_same_rows(exchange.write_team_csv(spark, data_dir), expected)


def test_team_files_written_directly_by_tasks_match_rerun_output(
    spark, tmp_path, monkeypatch
):
    def read_output_files():
        return sorted(
            (path.parent, path.read_bytes()) for path in tmp_path.rglob("*.csv")
        )

    rows = [
        samples.make_match(wrestler_school=text, event=text)
        for text in samples.EDGE_CASE_TEXTS
    ]
    raw_df = samples.make_input_df(
        spark,
        "raw_matches",
        samples.with_seq([*rows, *rows, samples.make_match(season=None)]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            csv_export,
            "write_csv",
            lambda *_, **__: pytest.fail("the driver would move every file"),
        )
        csv_export.write_team_csv(raw_df, str(tmp_path))
    initial_files = read_output_files()
    assert (tmp_path / "_SUCCESS").exists()
    csv_export.write_team_csv(raw_df, str(tmp_path))
    assert initial_files and read_output_files() == initial_files
    csv_export.write_team_csv(raw_df.filter("season IS NULL"), str(tmp_path))
    assert len(read_output_files()) == 1


def test_full_export_preserves_career_order_across_files(
    spark, data_dir, hot_keys, many_files
):
    expected = with_group_row_numbers(
        load(data_dir, "raw_matches"), ["wrestler_id"], "match_no"
    )
    assert_same_rows(exchange.write_full_csv(spark, data_dir), expected)


def test_season_overwrite_includes_feed_rows(spark, data_dir):
    feed_by_id = {
        row["feed_id"]: row
        for row in load(data_dir, "match_feed")
        if row["season"] == 2026
    }
    expected = expected_round_trip_rows(
        [*load(data_dir, "raw_matches"), *feed_by_id.values()]
    )
    assert_same_rows(exchange.write_season_csv(spark, data_dir), expected)


def test_season_overwrite_does_not_modify_other_partitions(spark, tmp_path):
    def make_raw_df(*seasons):
        return samples.make_input_df(
            spark,
            "raw_matches",
            samples.with_seq([samples.make_match(season=season) for season in seasons]),
        )

    csv_export.write_season_csv(make_raw_df(2023, 2024), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "year=2023")
    csv_export.write_season_csv(
        make_raw_df(2022, 2024, 2024), str(tmp_path), season=2024
    )
    assert mtimes_before and get_file_mtimes(tmp_path / "year=2023") == mtimes_before
    assert sorted(
        row.season for row in csv_export.read_export(spark, str(tmp_path)).collect()
    ) == [2023, 2024, 2024]


def test_export_round_trips_through_python_csv_reader(spark, tmp_path):
    rows = [
        samples.make_match(event=text, wrestler_school=text)
        for text in samples.EDGE_CASE_TEXTS
    ]
    csv_export.write_full_csv(
        samples.make_input_df(spark, "raw_matches", samples.with_seq(rows)),
        str(tmp_path),
    )
    parsed_files = [
        csv_records(path.read_bytes().decode())
        for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert {tuple(records[0]) for records in parsed_files} == {CSV_HEADER}
    assert [record for records in parsed_files for record in records[1:]] == [
        [str(row[name] or "") for name in MATCH_COLUMNS] for row in rows
    ]


def test_empty_export_writes_no_data_files(spark, tmp_path):
    csv_export.write_full_csv(
        samples.make_input_df(spark, "raw_matches", []), str(tmp_path)
    )
    assert (
        not list(tmp_path.rglob("*.csv"))
        and csv_export.read_export(spark, str(tmp_path)).isEmpty()
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_export.write_full_csv(
            samples.make_input_df(spark, "raw_matches", []), str(tmp_path)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_import_accepts_same_records_as_reference_reader(spark, data_dir, hot_keys):
    assert_same_rows(
        exchange.read_matches_csv(spark, data_dir),
        get_accepted_records(load(data_dir, "result_files")),
    )


def test_import_reports_rejection_reasons(spark, data_dir, tmp_path):
    landing_dir = tmp_path / "landed here"
    land_files(
        read_table(spark, data_dir, "result_files").filter("file_path LIKE '%odd%'"),
        str(landing_dir),
    )
    assert list(tmp_path.iterdir()) == [landing_dir]
    rejects_df = csv_import.read_matches_csv(spark, str(landing_dir)).rejects
    assert Counter(rejects_df.select("file_path", "reason").collect()) == {
        ("odd/empty.csv", "empty_file"): 1,
        ("odd/null.csv", "empty_file"): 1,
        ("odd/late header.csv", "bad_header"): 1,
        ("odd/mixed.csv", "repeated_header"): 1,
        ("odd/mixed.csv", "wrong_field_count"): 3,
        ("odd/mixed.csv", "bad_season"): 1,
        ("odd/mixed.csv", "bad_id"): 1,
    }


def test_imports_plain_directory_in_path_order(spark, tmp_path):
    paths = ["A&M [old]/2024 (1).csv", "Lake State/50% + more.csv"]
    for file_no, path in enumerate(paths):
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text(
            samples.to_csv_text(
                [samples.make_match(score=f"{file_no}-{i}") for i in range(2)]
            )
        )
    matches_df = csv_import.read_matches_csv(spark, str(tmp_path)).matches
    assert {row.file_path for row in matches_df.collect()} == set(paths)
    sequenced_df = csv_import.assign_seq_in_file_order(matches_df).select(
        "seq", "score"
    )
    assert sorted(sequenced_df.collect()) == list(
        enumerate(["0-0", "0-1", "1-0", "1-1"])
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_seq_assignment_sorts_only_one_row_per_file(
    spark, hot_keys, many_files, stored_row_counts, monkeypatch, broadcast
):
    positions = [
        (f"{file_no}.csv", record_no)
        for file_no in range(30)
        for record_no in range(500 if file_no == 7 else 1 + file_no % 3)
    ]
    rows = [
        samples.make_match(seq=record_no, event=path, score=str(record_no))
        for path, record_no in positions
    ]
    records_df = samples.make_input_df(spark, "raw_matches", rows).selectExpr(
        "event AS file_path", "seq AS record_no", "*"
    )
    if not broadcast:
        monkeypatch.setattr(csv_import, "MAX_BROADCAST_BYTES", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sequenced_df = csv_import.assign_seq_in_file_order(records_df.drop("seq"))
        assert (
            "hashpartitioning" not in get_executed_plan(sequenced_df)
        ) == broadcast and max(stored_row_counts) == 30
        assert {
            row.seq: (row.event, int(row.score)) for row in sequenced_df.collect()
        } == dict(enumerate(sorted(positions)))
    assert csv_import.assign_seq_in_file_order(
        records_df.drop("seq").limit(0)
    ).isEmpty()


def test_import_rejects_zero_byte_files(spark, tmp_path):
    assert csv_import.read_matches_csv(spark, str(tmp_path)).rejects.isEmpty()
    school_dir = tmp_path / "São José A&M [50% + 1]"
    school_dir.mkdir()
    (school_dir / "cut off.csv").touch()
    (school_dir / "whole.csv").write_text(samples.to_csv_text([samples.make_match()]))
    result = csv_import.read_matches_csv(spark, str(tmp_path))
    assert result.rejects.collect() == [
        (f"{school_dir.name}/cut off.csv", "empty_file", None)
    ]
    assert result.matches.select(*csv_import.FILE_ORDER).collect() == [
        (f"{school_dir.name}/whole.csv", 0)
    ]


def test_csv_to_snapshot(spark, data_dir, tmp_path):
    records = get_accepted_records(
        sorted(load(data_dir, "result_files"), key=lambda file: file["file_path"])
    )
    folder = samples.write_tables(tmp_path, raw_matches=samples.with_seq(records))
    assert_same_rows(
        exchange.csv_to_snapshot(spark, data_dir),
        run_sql(folder, wrestlers_sql.WRESTLER_SNAPSHOT),
    )


def test_union_preserves_all_rows_from_every_source(spark, data_dir):
    site = Crawl(load(data_dir, "site_pages"))
    active_team_seasons = site.team_seasons(
        load(data_dir, "former_teams"), load(data_dir, "team_activity")
    )
    sources = {
        "archive": load(data_dir, "raw_matches"),
        "files": get_accepted_records(load(data_dir, "result_files")),
        "crawl": site.matches(site.entries(active_team_seasons)),
    }
    expected = [
        row | {"source": name}
        for name, rows in sources.items()
        for row in select_columns(rows, *MATCH_COLUMNS)
    ]
    assert_same_rows(exchange.union_matches(spark, data_dir), expected)


def test_union_raises_on_schema_mismatch(spark):
    raw_df = samples.make_input_df(spark, "raw_matches", [])
    with pytest.raises(SchemaError, match="source 'files': season should be int"):
        union_matches(
            archive=raw_df,
            files=raw_df.withColumn("season", raw_df.season.cast("string")),
        )


@pytest.mark.parametrize(
    "remote, split", [(False, "100"), (True, "100"), (True, "128m")]
)
def test_import_handles_edge_case_files_without_data_loss(
    spark, tmp_path, remote_folder, remote, split
):
    # The malformed records are synthetic.
    valid_prefix = "2024,11/05,Lake Open,157,W,DEC,6-1,Bo Birch,2,Hill Tech,Ann Ash,1,"
    contents = {
        "wide.csv": f"{samples.HEADER}\n{',' * 25_000}\n{valid_prefix}After",
        "a.csv.gz": f"{samples.HEADER}\n{valid_prefix}Not packed\n",
        "returns.csv": f'{samples.HEADER}\r\n{valid_prefix}"Lake\r"\r\n{valid_prefix}"Lake\r"\n{valid_prefix}Lake\r\n',
        "quotes~*.csv": f'{samples.HEADER}\n{valid_prefix}6" tall\n{valid_prefix}"a\n\n,""b"",\n"\n{valid_prefix}"never closed',
    }
    folder = remote_folder if remote else str(tmp_path)
    exports = [
        {"file_path": path, "content": content} for path, content in contents.items()
    ]
    land_files(
        samples.make_input_df(spark, "result_files", exports), f"{folder}/landed"
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split,
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        result = csv_import.read_matches_csv(spark, f"{folder}/landed")
    schools = [row.wrestler_school for row in sorted(result.matches.collect())]
    assert schools == [
        "Not packed",
        '6" tall',
        'a\n\n,"b",\n',
        "Lake\r",
        "Lake\r",
        "Lake",
        "After",
    ]
    rejects = dict(result.rejects.select("file_path", "reason").collect())
    assert rejects == {
        "wide.csv": "wrong_field_count",
        "quotes~*.csv": "wrong_field_count",
    }


def test_large_file_is_parsed_and_numbered_in_parallel(spark, tmp_path, many_files):
    events = ["plain", 'a\n"b",\n', "long\n" * 500, '"\n"', ""]
    content = samples.to_csv_text(
        [samples.make_match(event=events[i % 5], score=str(i)) for i in range(200)]
    )
    content = "\n" * 2_500 + content + content
    (tmp_path / "full.csv").write_bytes(content.encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.maxPartitionNum": "8",
        },
    ):
        result = csv_import.read_matches_csv(spark, str(tmp_path))
    assert_same_rows(
        result.matches,
        get_accepted_records([{"file_path": "full.csv", "content": content}]),
    )
    # Each task writes the records it validated to a separate part file.
    part_dfs = [spark.read.parquet(path) for path in result.matches.inputFiles()]
    row_counts = [
        df.filter("problem IS NULL").count()
        for df in part_dfs
        if "problem" in df.columns
    ]
    assert sum(row_counts) == 400 and max(row_counts) < sum(row_counts) / 2


@pytest.fixture(params=["128m", "700"], ids=["whole", "in_splits"])
def either_way(request, spark):
    """Run the test once with whole-file reads and once with small input splits."""
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with session_settings(spark, settings):
        yield


def test_import_preserves_arbitrary_text(spark, tmp_path, either_way):
    rng = random.Random(1)
    embedded_record = "\n2024,11/05,Lake Open,157,W,DEC,6-1,Bo Birch,2,Hill Tech,Ann Ash,1,Lake State\n"
    fragments = [
        *'""",,\n\n\r\\ #%+a\x00é',
        "\r\n",
        chr(0xFFFF),
        samples.BYTE_ORDER_MARK,
        embedded_record,
        samples.HEADER,
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    def make_csv(row_indices):
        return samples.to_csv_text(
            [
                samples.make_match(
                    date_text=make_text(),
                    event=make_text(),
                    wrestler_school=make_text(),
                )
                for _ in row_indices
            ]
        )

    exports = [
        {"file_path": f"{size}.csv", "content": make_csv(range(size))}
        for size in (1, 63, 64, 65, 1_500)
    ]
    for export in exports:
        (tmp_path / export["file_path"]).write_bytes(export["content"].encode())
    result = csv_import.read_matches_csv(spark, str(tmp_path))
    assert_same_rows(result.matches, get_accepted_records(exports))
    assert result.rejects.collect() == []


def test_unbalanced_quote_does_not_affect_other_lines(spark, tmp_path, either_way):
    # The malformed records are synthetic.
    valid_prefix = "2024,11/05,Lake Open,157,W,DEC,6-1,Bo Birch,2,Hill Tech,Ann Ash,1,"
    suffixes = ['6"', '"two\nlines"', '"never closed', '"Lake, State"', "Last"]
    lines = [
        "\n" * 800,
        samples.HEADER,
        *(valid_prefix + suffix for suffix in suffixes),
    ]
    for name, file_lines in {
        "quotes.csv": lines,
        "blank.csv": lines[:1],
        "headless.csv": lines[::2],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    result = csv_import.read_matches_csv(spark, str(tmp_path))
    schools = [row.wrestler_school for row in sorted(result.matches.collect())]
    assert schools == ['6"', "two\nlines", "Lake, State", "Last"]
    assert sorted(result.rejects.collect()) == [
        ("blank.csv", "empty_file", None),
        ("headless.csv", "bad_header", None),
        ("quotes.csv", "wrong_field_count", valid_prefix + '"never closed'),
    ]


def test_small_files_are_imported_without_shuffle(spark, tmp_path):
    (tmp_path / "team.csv").write_bytes(
        samples.to_csv_text([samples.make_match(event="two\nlines")] * 40).encode()
    )
    with written_plans() as plans:
        matches_df = csv_import.read_matches_csv(spark, str(tmp_path)).matches
    assert len(plans) == 1 and not re.search(
        "Aggregate|Window|Join|Exchange", plans[0] + get_executed_plan(matches_df)
    )
    assert "from_csv" in get_executed_plan(matches_df) and matches_df.count() == 40


def test_large_file_is_materialized_once_without_shuffling_records(
    spark, tmp_path, stored_row_counts
):
    rows = [
        samples.make_match(event="two\nlines" if i % 1_000 == 0 else "Lake, Open")
        for i in range(16_000)
    ]
    (tmp_path / "full.csv").write_bytes(samples.to_csv_text(rows).encode())
    # Disable automatic broadcast joins to simulate large tables.
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        matches_df = csv_import.read_matches_csv(spark, str(tmp_path)).matches
        assert sorted(row.record_no for row in matches_df.collect()) == list(
            range(16_000)
        )
    (arrow_plan,) = (plan for plan in plans if "MapInArrow" in plan)
    assert stored_row_counts == [
        0,
        1,
        1 + 16_000,
        0,
        1,
    ] and "hashpartitioning" not in arrow_plan + get_executed_plan(matches_df)


def test_multiline_fields_span_batches_when_splits_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    events = ["plain", "two\nlines", "long\n" * 200, '"\n"']
    content = samples.to_csv_text(
        [samples.make_match(event=events[i % 4], score=f"{i}\n") for i in range(60)]
    )
    exports = [
        {"file_path": name, "content": content} for name in ("one.csv", "two.csv")
    ]
    for export in exports:
        (tmp_path / export["file_path"]).write_bytes(content.encode())
    monkeypatch.setattr(quoted_lines, "MAX_BROADCAST_SPLITS", 5)
    settings = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.maxPartitionNum": "4",
    }
    with session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        result = csv_import.read_matches_csv(spark, str(tmp_path))
    assert_same_rows(result.matches, get_accepted_records(exports))

"""Tests that the warehouse tables store the merged archive with unique keys that are stable across loads."""

import pytest
from matside.queries import archive, archive_sql
from matside.schemas import MATCH_COLUMNS
from tests.compare import assert_same_rows, load, select_columns, collect_rows, run_sql
from tests.samples import (
    make_input_df,
    make_match,
    make_feed_message,
    with_seq,
    write_tables,
)


def test_both_loads_round_trip_and_surrogate_keys_map_one_to_one_to_natural_keys(
    spark, data_dir, hot_keys, tmp_path
):
    rows = collect_rows(archive.load_match_warehouse(spark, data_dir))
    columns = ("seq", "feed_id", *MATCH_COLUMNS)
    initial_rows = [row | {"feed_id": None} for row in load(data_dir, "raw_matches")]
    for load_no, expected in enumerate(
        (initial_rows, run_sql(data_dir, archive_sql.UPSERT_MATCH_FEED)), 1
    ):
        assert_same_rows(
            select_columns(
                (row for row in rows if row["load_no"] == load_no), *columns
            ),
            select_columns(expected, *columns),
        )

    input_dir = write_tables(
        tmp_path, raw_matches=[row | {"seq": seq} for seq, row in enumerate(rows)]
    )
    for projected_row in run_sql(input_dir, archive_sql.PROJECT_MATCHES):
        row, wrestler_ids = rows[projected_row["seq"]], frozenset(
            (projected_row["wrestler_id"], projected_row["opponent_id"])
        )
        row["bout"] = projected_row["match_date"] and (
            projected_row["match_date"],
            row["event"],
            wrestler_ids,
        )
        assert (
            (row["bout"] is None) == (row["bout_key"] is None)
            and row["school_key"]
            and row["event_key"]
        )
    for surrogate_key_column, *natural_key_columns in (
        ("school_key", "wrestler_school"),
        ("event_key", "season", "event"),
        ("bout_key", "bout"),
    ):
        key_pairs = {
            (
                row[surrogate_key_column],
                tuple(row[column] for column in natural_key_columns),
            )
            for row in rows
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )

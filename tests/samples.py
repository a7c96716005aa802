"""Builders for small test inputs. All people, schools, pages and malformed texts here are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matside.operators.prepare import project_matches
from matside.operators.skew import HOT_KEY_ROWS_SETTING
from matside.schemas import CSV_HEADER, INPUT_SCHEMAS, MATCH_COLUMNS
from tests.compare import Row, load

BASE_URL = "https://results.example"
BASE_TIMESTAMP = datetime(2026, 1, 10, 12)
HEADER = ",".join(CSV_HEADER)
BYTE_ORDER_MARK = chr(0xFEFF)

# Lower the hot-key threshold so that small inputs exercise both the skew-handling and the regular plans.
LOW_HOT_KEY_THRESHOLD_SETTINGS = {HOT_KEY_ROWS_SETTING: "12"}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "null",
    " padded\t",
    'a "quoted" word',
    '"',
    '""',
    "comma, inside",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "\n",
    "#hash",
    "École 中 🤼",
    "long " * 2000,
)


def make_match(**values) -> Row:
    """Build a complete match row, overriding the defaults with the given values."""
    bout = (2024, "11/05", "Lake Open", "157", "W", "DEC", "6-1")
    defaults = (*bout, "Bo Birch", 2, "Hill Tech", "Ann Ash", 1, "Lake State")
    return dict(zip(MATCH_COLUMNS, defaults)) | values


def with_seq(rows: list[Row], start: int = 0) -> list[Row]:
    return [{"seq": start + 3 * i} | row for i, row in enumerate(rows)]


def make_feed_message(feed_id: int, hours: float = 0, **values) -> Row:
    return {
        "feed_id": feed_id,
        "scraped_at": BASE_TIMESTAMP + timedelta(hours=hours),
    } | make_match(**values)


def make_capture(capture_id: int, page: Row, minutes: float = 0, **values) -> Row:
    fetch_metadata = {
        "capture_id": capture_id,
        "fetched_at": BASE_TIMESTAMP + timedelta(minutes=minutes),
    }
    return page | fetch_metadata | {"worker": "odd-worker", "http_status": 200} | values


def _to_arrow_table(table_name: str, rows: list[Row]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[Row]) -> DataFrame:
    """Create a DataFrame from the rows using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_dated_matches_df(spark: SparkSession, rows: list[Row]) -> DataFrame:
    return project_matches(make_input_df(spark, "raw_matches", with_seq(rows)))


def write_tables(folder: Path, **tables: list[Row]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_page(path: str, html: str | None) -> Row:
    return {"url": BASE_URL + path, "fetched_at": BASE_TIMESTAMP, "html": html}


def make_rankings_page(*teams: str) -> Row:
    cells = "".join(
        f'<td><a href="/team/{team}/profile">{team}</a></td>' for team in teams
    )
    return make_page("/d1/rankings/dual?page=odd", f"<table><tr>{cells}</tr></table>")


def make_roster_page(season: int, team: str, *rows: str) -> Row:
    table = '<table class="table-striped table table-sm table-hover"><tbody><tr><th>Name</th></tr>'
    html = f'<div id="roster">{table}{"".join(rows)}</tbody></table></div>'
    return make_page(f"/season/{season}/team/{team}/profile", html)


def make_roster_row(wrestler_id: int | str, name: str) -> str:
    return f'<tr><td>157</td><td><a href="/wrestler/{wrestler_id}/slug/profile">{name}</a></td></tr>'


def make_profile_page(
    wrestler_id: int, seasons: dict[int | str, list[str]], slug: str = "slug"
) -> Row:
    blocks = (
        f'<div class="row mt-1"><h2>{season} Season</h2></div>'
        f'<div class="row"><table class="table">{"".join(rows)}</table></div>'
        for season, rows in seasons.items()
    )
    return make_page(f"/wrestler/{wrestler_id}/{slug}/profile", "".join(blocks))


def make_bout_row(
    opponent_id: int | str = 2,
    date_text: str = "11/05",
    result: str = "W",
    score: str = "6-1",
    rank: int = 9,
) -> str:
    link = f'<a href="/wrestler/{opponent_id}/slug/profile">#{rank} Birch, Bo</a> (4-1)'
    cells = (
        "",
        link,
        "#12 Hill Tech (HT)",
        date_text,
        "Lake Open",
        "157",
        f"<b>{result}</b>",
        "DEC",
        score,
    )
    return f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"


def to_csv_text(rows: list[Row], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [CSV_HEADER, *([row[name] for name in MATCH_COLUMNS] for row in rows)]
    )
    return buffer.getvalue()


def make_edge_case_matches(rng: random.Random, count: int) -> list[Row]:
    """Generate matches over few wrestlers and dates, so same-day bouts, rematches, ties and self-bouts are common."""
    dates = ["11/05", "11/5", "08/01", "7/31", "2/29", "02/10", "2/9", "12/31"] * 3
    invalid_dates = [
        None,
        "",
        "13/01",
        "0/1",
        "4/31",
        " 1/2",
        "1/2\n",
        "1/2/2024",
        "١/٢",
    ]
    return [
        make_match(
            season=rng.choice(
                [2023, 2024, 2025] * 12 + [2013, 2026, 2400, 9999, 1000, 999, 10000, -1]
            ),
            date_text=rng.choice(dates + invalid_dates),
            event=rng.choice(EDGE_CASE_TEXTS + ("Lake Open",) * 30),
            weight_class=rng.choice(["157"] * 9 + ["HWT", "", None]),
            result=rng.choice(["W"] * 8 + ["L"] * 6 + ["NC", "w", "", None]),
            result_type=rng.choice(
                ["DEC", "DEC", "FALL", "TF5", "MD", "TF4", "Fall", None]
            ),
            opponent_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 77, 1000]),
            opponent_school=rng.choice(
                ["Hill Tech", "Hill Tech", "hill tech", "", None]
            ),
            wrestler=rng.choice(["Ann Ash"] * 5 + ["Ash, Ann", "", None]),
            wrestler_id=(wrestler_id := rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6])),
            wrestler_school=rng.choice(
                ["Lake State", "lake state", "Lake/State"][: 1 + wrestler_id % 3]
            ),
        )
        for _ in range(count)
    ]


def _make_edge_case_pages() -> list[Row]:
    names = [
        "#3 Ash, Ann",
        "Ash, Ann",
        "#3Ash, Ann",
        "#3 Ash,",
        "",
        "#3&nbsp;Ash,&#32;Jr., <i>Ann</i>",
    ]
    malformed_rows = [
        "<tr><td>One cell</td></tr>",
        "<tr><td></td><td>No link</td></tr>",
        make_roster_row("x", "Bad id"),
    ]
    bouts = [
        make_bout_row(),
        make_bout_row(rank=4),
        make_bout_row(3, score="&nbsp;"),
        make_bout_row("x"),
        f"<!-- {make_bout_row(9)} -->",
    ]
    return [
        make_rankings_page("7/lake-state", "7/lake-st", "8/o'hill-3rivers", "tba/new"),
        make_roster_page(
            2024,
            "7/lake-state",
            *(make_roster_row(1, name) for name in names),
            *malformed_rows,
        ),
        make_roster_page(
            2024,
            "8/o'hill-3rivers",
            make_roster_row(1, "#1 Ash, Ann"),
            *[make_roster_row(2, "Birch, Bo")] * 15,
        ),
        make_roster_page(2013, "7/lake-state", make_roster_row(1, "#1 Ash, Ann")),
        make_page("/season/2025/team/7/lake-state/profile", "<p>Please sign in</p>"),
        make_page("/season/2026/team/7/lake-state/profile", None),
        make_profile_page(
            1,
            {
                2024: bouts + [make_bout_row(2, f"1/{day}") for day in range(1, 20)],
                "Career": [make_bout_row()],
            },
        ),
        make_profile_page(
            1, {2024: [make_bout_row(), make_bout_row(4, "TBD")]}, slug="other-slug"
        ),
        make_profile_page(
            2, {2024: [make_bout_row(1, result="L"), make_bout_row(1, "1/25")]}
        ),
        make_page("/wrestler/3/slug/profile#bouts", ""),
        make_page("/wrestler/1234567890123456789/slug/profile", make_bout_row()),
        make_page("/wrestler/4/slug/profile/", make_bout_row()),
    ]


def _make_edge_case_captures() -> list[Row]:
    def make_profile(*bouts: str) -> Row:
        return make_profile_page(2, {2024: list(bouts)})

    return [
        make_capture(9003, make_profile(make_bout_row(1, result="L", score="7-1")), 60),
        make_capture(9002, make_profile(make_bout_row(5)), 60),
        make_capture(9001, make_profile(make_bout_row(6)), 0),
        make_capture(9004, make_profile(), 121, http_status=401),
        make_capture(9005, make_profile(), 30, http_status=None),
        make_capture(
            9006,
            make_roster_page(2026, "7/lake-state", make_roster_row(1, "Ash, Ann")),
            -500,
        ),
        make_capture(
            9007,
            make_roster_page(2024, "7/lake-state", make_roster_row(1, "#2 Ash, Anna")),
            200,
        ),
        make_capture(9008, make_profile_page(1, {}, slug="other-slug"), 201),
    ]


def _make_edge_case_files(rows: list[Row]) -> list[Row]:
    valid_line = (
        "2024,11/05,Open,157,W,DEC,6-1,Bo Birch,2,Hill Tech,Ann Ash,1,Lake State"
    )
    invalid_lines = [
        HEADER,
        valid_line + ",extra",
        valid_line[:20],
        valid_line.replace(",2,", ",+2,"),
        valid_line.replace("2024", "2023/2024"),
        " ",
    ]
    contents = {
        "odd/_crlf [1] 100% a+b.csv": BYTE_ORDER_MARK + to_csv_text(rows),
        "../odd:é/" + "deep" * 70: to_csv_text(rows, "\n").removesuffix("\n"),
        "odd/mixed.csv": f"\r\n{HEADER}\n{valid_line}\r\n\r\n\n"
        + "\n".join(invalid_lines)
        + f"\r\n{valid_line}",
        "odd/late header.csv": f"{valid_line}\n{HEADER}\n{valid_line}\n",
        "odd/header only.csv": HEADER,
        "odd/empty.csv": "",
        "odd/null.csv": None,
    }
    return [
        {"file_path": path, "written_at": BASE_TIMESTAMP, "content": content}
        for path, content in contents.items()
    ]


def write_with_edge_case_rows(data_dir: str, folder: Path) -> str:
    """Copy the input tables from `data_dir` to `folder`, adding edge-case rows and randomizing the row order."""
    rng = random.Random(5)
    matches = make_edge_case_matches(rng, 400) + [make_match()] * 40
    feed = [
        make_feed_message(10**6 + i, rng.choice([0, 0, 48, 49]), **row)
        for i, row in enumerate(make_edge_case_matches(rng, 120))
    ]
    dates = [
        None,
        date(2023, 11, 5),
        date(2024, 2, 10),
        date(2024, 8, 1),
        date(2026, 4, 1),
        date(1900, 1, 1),
    ]
    pairings = [
        {
            "pairing_id": 10**6 + i,
            "bout_date": rng.choice(dates),
            "wrestler_id": rng.choice([1, 1, 2, 3, 77]),
            "wrestler": rng.choice(["Ann Ash", "ann ash", "", None]),
            "opponent_id": rng.choice([1, 2, 4, 77, 1000, None, None]),
        }
        for i in range(90)
    ]
    roster_keys = {
        (rng.choice([2020, 2021, 2023]), rng.randrange(20), rng.choice([1, 1, 2, 3]))
        for _ in range(150)
    }
    edge_case_rows = {
        "raw_matches": with_seq(matches, start=10**12),
        "match_feed": feed + feed[:30],
        "pairings": pairings,
        "roster_entries": [
            dict(
                season=season,
                team_id=team,
                team_slug=f"é-{team}a",
                wrestler_id=wrestler,
                wrestler_slug="slug",
            )
            for season, team, wrestler in sorted(roster_keys)
        ],
        "site_pages": _make_edge_case_pages(),
        "page_recaptures": _make_edge_case_captures(),
        "crawl_requests": [
            {"team_id": 7, "team_slug": slug, "season": 2024}
            for slug in ("lake-state", "lake") * 2
        ],
        "former_teams": [{"team_id": 7, "team_slug": "lake-state"}],
        "team_activity": [
            {"team_slug": "lake-st", "first_season": 2020, "last_season": 2019}
        ],
        "result_files": _make_edge_case_files(
            [make_match(event=text, wrestler_school=text) for text in EDGE_CASE_TEXTS]
        ),
    }
    tables = {
        table_name: load(data_dir, table_name) + edge_case_rows[table_name]
        for table_name in INPUT_SCHEMAS
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)

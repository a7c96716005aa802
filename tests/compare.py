"""Compare tables as multisets of rows, with a tolerance for floats."""

import io
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from contextvars import ContextVar
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from matside.schemas import INPUT_SCHEMAS

Row = dict[str, Any]

_recorded_plans: ContextVar[list[str] | None] = ContextVar(
    "recorded_plans", default=None
)


def collect_rows(table: DataFrame | Iterable[Row]) -> list[Row]:
    if isinstance(table, DataFrame):
        return [row.asDict(recursive=True) for row in table.collect()]
    return list(table)


def load(data_dir: str, table_name: str) -> list[Row]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[Row]:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def select_columns(rows: Iterable[Row], *columns: str) -> list[Row]:
    return [{name: row[name] for name in columns} for row in rows]


def _sort_key(row: Row) -> tuple[str, list[float]]:
    values = [row[name] for name in sorted(row)]
    floats = [round(value, 6) for value in values if isinstance(value, float)]
    return repr([value for value in values if not isinstance(value, float)]), floats


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Row], expected: DataFrame | Iterable[Row]
) -> None:
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) {differences} in {row}"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, so tests can assert that none changed."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )


def record_plan(df: DataFrame) -> None:
    if (plans := _recorded_plans.get()) is not None:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written in the block, since a materialized result's plan is just a scan."""
    token = _recorded_plans.set([])
    try:
        yield _recorded_plans.get()
    finally:
        _recorded_plans.reset(token)

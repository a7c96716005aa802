"""A dimensional model of the matches: a results fact table with school, event and bout dimensions.

Surrogate keys are sequential rather than hashed, so they cannot collide at any scale. Once assigned, a key is never
changed or deleted, even if a correction leaves it unreferenced.

A load updates the tables one by one, checks their integrity, and then commits a small manifest of their versions.
Readers use that manifest, so they see a consistent snapshot of all four tables even if a later load fails partway.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.operators import merge
from matside.operators.lookup import RowBlocks
from matside.operators.prefilter import split_by_keys
from matside.operators.prepare import match_date
from matside.operators.skew import index_rows, get_latest_rows
from matside.schemas import INPUT_SCHEMAS, MATCH_COLUMNS, require_columns
from matside.session import run_together
from matside.sources import files
from matside.sources.keyed_table import KeyedTable
from matside.sources.scratch import materialize, scratch_scope
from matside.sources.tables import use_high_compression


class Dimension(NamedTuple):
    """A dimension table with one surrogate ``key`` per combination of ``columns`` in rows that satisfy ``where``."""

    table: str
    key: str
    columns: tuple[str, ...]
    where: str = "true"


SCHOOLS = Dimension("schools", "school_key", ("wrestler_school",))
EVENTS = Dimension("events", "event_key", ("season", "event"))
BOUTS = Dimension(
    "bouts",
    "bout_key",
    ("match_date", "event_key", "low_id", "high_id"),
    "match_date IS NOT NULL",
)
DIMENSIONS = (SCHOOLS, EVENTS, BOUTS)
RESULTS = "results"

_DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
_STORED_COLUMNS = tuple(
    name for name in MATCH_COLUMNS if name not in ("wrestler_school", "event")
)


class IntegrityError(RuntimeError):
    """Raised when a load would violate key uniqueness or referential integrity."""


def find_integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one ``problem`` row per type of integrity violation found in the four tables."""
    violations = []
    for dimension in DIMENSIONS:
        rows = tables[dimension.table]
        fact_rows = (
            tables[RESULTS]
            .withColumn("match_date", match_date())
            .filter(dimension.where)
        )
        checks = {
            "repeats a key": rows.groupBy(dimension.key).count().filter("count > 1"),
            "has two keys for one thing": rows.groupBy(*dimension.columns)
            .count()
            .filter("count > 1"),
            "lacks a key in use": fact_rows.select(dimension.key)
            .distinct()
            .join(rows, dimension.key, "left_anti"),
        }
        violations += [
            df.select(F.lit(f"{dimension.table} {label}").alias("problem"))
            for label, df in checks.items()
        ]
    return reduce(DataFrame.union, violations).distinct()


class MatchWarehouse:
    """The fact table and three dimension tables under ``folder``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables = {
            dim.table: KeyedTable(spark, f"{folder}/{dim.table}", [dim.key])
            for dim in DIMENSIONS
        }
        result_key = [
            EVENTS.key if name == "event" else name for name in merge.BOUT_KEY
        ]
        self._tables[RESULTS] = KeyedTable(
            spark, f"{folder}/{RESULTS}", result_key, partition_by=["season"]
        )

    @property
    def loads(self) -> int:
        """The number of committed loads, excluding no-op loads."""
        return files.count_entries(self.spark, f"{self.folder}/loads", "*.json")

    def tables(self, load_no: int | None = None) -> dict[str, DataFrame]:
        """Return the four tables by name, as of ``load_no`` or, by default, the latest load."""
        return {
            name: self._tables[name].read(version)
            for name, version in self._versions(load_no).items()
        }

    def matches(self, load_no: int | None = None) -> DataFrame:
        """Return every stored match row, denormalized, with its ``seq``, ``feed_id`` and three surrogate keys."""
        tables = self.tables(load_no)
        results = RowBlocks(
            tables[RESULTS].drop("scraped_at"),
            wrestler_school=[SCHOOLS.key],
            event=[EVENTS.key],
        )
        rows = results.look_up(
            wrestler_school=tables[SCHOOLS.table], event=tables[EVENTS.table]
        )
        return rows.select(*merge.MERGED_ORDER, *_DIMENSION_KEYS, *MATCH_COLUMNS)

    def load_archive(self, raw: DataFrame) -> None:
        """Write every scraped row, uncleaned, as the initial load. Does nothing if a load is already committed."""
        with scratch_scope(self.spark), use_high_compression(self.spark):
            if not self.loads:
                rows = merge.as_archive(
                    require_columns(raw, INPUT_SCHEMAS["raw_matches"], "match rows")
                )
                self._tables[RESULTS].overwrite(self._as_results(rows))
                self._complete_load()

    def apply_feed(self, feed: DataFrame) -> None:
        """Upsert new and corrected rows as an incremental load. Only changes are written, so this is idempotent."""
        self._versions()
        results = self._tables[RESULTS]
        feed = require_columns(feed, INPUT_SCHEMAS["match_feed"], "feed")
        with scratch_scope(self.spark), use_high_compression(self.spark):
            latest_rows = materialize(
                get_latest_rows(feed, merge.BOUT_KEY, "scraped_at", "feed_id"), "newest"
            )
            keyed = materialize(
                self._as_results(
                    latest_rows.withColumn("seq", F.lit(None).cast("long"))
                ),
                "keyed-feed",
            )
            # Within a season, event keys map one-to-one to event names, so either works in the merge key.
            existing, incoming = (
                rows.withColumnRenamed(EVENTS.key, "event")
                for rows in (results.read(), keyed)
            )
            changes = materialize(
                merge.feed_changes(existing, incoming.drop("seq"), results.hot_keys()),
                "changes",
            )
            if not changes.isEmpty():
                results.upsert(changes.withColumnRenamed("event", EVENTS.key))
            self._complete_load()

    def _versions(self, load_no: int | None = None) -> dict[str, int]:
        if not (load_no := load_no or self.loads):
            raise FileNotFoundError(f"no archive has been loaded into {self.folder}")
        return files.read_json_record(
            self.spark, f"{self.folder}/loads/{load_no:010d}.json"
        )

    def _complete_load(self) -> None:
        versions = {name: table.version for name, table in self._tables.items()}
        load_count = self.loads
        if load_count and versions == self._versions(load_count):
            return
        if violations := find_integrity_violations(
            {name: table.read() for name, table in self._tables.items()}
        ).collect():
            raise IntegrityError("; ".join(sorted(row.problem for row in violations)))
        files.write_json_record(
            self.spark, f"{self.folder}/loads/{load_count + 1:010d}.json", versions
        )

    def _known(self, natural_keys: DataFrame, dimension: Dimension) -> DataFrame:
        """Return the existing dimension rows that may match ``natural_keys``.

        Only incremental loads are prefiltered: the initial load references every row, while a feed references few.
        """
        existing = self._tables[dimension.table].read()
        return (
            split_by_keys(existing, natural_keys, dimension.columns)[0]
            if self.loads
            else existing
        )

    def _register(self, rows: DataFrame, dimension: Dimension) -> None:
        """Insert the new natural keys in ``rows`` into the dimension, assigning the next available surrogate keys."""
        table = self._tables[dimension.table]
        natural_keys = (
            rows.filter(dimension.where).select(*dimension.columns).distinct()
        )
        table.create(
            natural_keys.select(
                F.lit(None).cast("long").alias(dimension.key), "*"
            ).schema
        )
        existing = self._known(rows, dimension)
        new_rows = index_rows(
            natural_keys.subtract(existing.drop(dimension.key)),
            dimension.columns,
            dimension.key,
        )
        if not new_rows.isEmpty():
            max_key = table.read().select(F.max(dimension.key)).first()[0] or 0
            table.upsert(
                new_rows.withColumn(dimension.key, F.col(dimension.key) + max_key + 1)
            )

    def _with_keys(
        self,
        rows: DataFrame,
        dimensions: Sequence[Dimension],
        drop_columns: Sequence[str],
    ) -> DataFrame:
        """Replace ``drop_columns`` with the dimensions' surrogate keys, inserting any new dimension rows first."""
        blocks = RowBlocks(
            rows,
            drop_columns,
            **{dimension.key: dimension.columns for dimension in dimensions},
        )

        def resolve_keys(dimension: Dimension) -> tuple[str, DataFrame]:
            natural_keys = blocks.keys(dimension.key)
            self._register(natural_keys, dimension)
            return dimension.key, self._known(natural_keys, dimension)

        return blocks.look_up(
            **dict(
                run_together(
                    self.spark, *(partial(resolve_keys, dim) for dim in dimensions)
                )
            )
        )

    def _as_results(self, rows: DataFrame) -> DataFrame:
        """Convert match rows to the results table schema, assigning surrogate keys where needed."""
        ids = "wrestler_id", "opponent_id"
        bout_columns = {
            "match_date": match_date(),
            "low_id": F.least(*ids),
            "high_id": F.greatest(*ids),
        }
        with_school_event_keys = self._with_keys(
            rows, [SCHOOLS, EVENTS], ["wrestler_school", "event"]
        )
        keyed = self._with_keys(
            with_school_event_keys.withColumns(bout_columns),
            [BOUTS],
            list(bout_columns),
        )
        return keyed.select(
            *merge.MERGED_ORDER, "scraped_at", *_DIMENSION_KEYS, *_STORED_COLUMNS
        )

"""Evaluate :mod:`~matside.functions.form` metrics on histories: once per wrestler, or point-in-time for every date.

A wrestler's *history* at a date is their own rows on earlier dates, ordered by date and then by ``seq``.
Same-day bouts are excluded to prevent leakage from a tournament's earlier matches.

A typical career fits in one task and is handled by window functions after a single shuffle. A hot ID is
first pre-aggregated to one row per day, which bounds its window by the number of days, and the metrics are
then attached to its rows with a salted join.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.functions.form import Metrics, to_sql_expressions, collect_aggregates
from matside.functions.results import is_bonus, is_loss, is_win
from matside.operators.prepare import drop_undated
from matside.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_per_key_set,
    number_rows,
    add_running_sums,
    salted_join,
)
from matside.sources.scratch import materialize

# Same-day rows follow source page order, unless the caller specifies other sort columns.
SEQ_ORDER = ("seq",)

# The 0/1 indicator columns that metrics read.
FLAG_COLUMNS = ("bout", "win", "loss", "bonus")

_PRECEDING_FRAME = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class BusyIds(NamedTuple):
    """The hot keys of ``wrestler_id`` (``owners``), ``opponent_id`` (``opponents``) and both together (``pairs``)."""

    owners: HotKeys
    opponents: HotKeys
    pairs: HotKeys

    @classmethod
    def of(cls, rows: DataFrame) -> "BusyIds":
        """Detect all three sets of hot keys in one pass."""
        return cls(
            *find_hot_keys_per_key_set(
                rows, ["wrestler_id"], ["opponent_id"], ["wrestler_id", "opponent_id"]
            )
        )

    @property
    def either(self) -> HotKeys:
        """The union of hot wrestler and opponent IDs, bound to ``wrestler_id``."""
        return self.owners | self.opponents

    def without_owners(self) -> "BusyIds":
        """Return a copy with no hot wrestler IDs, for use once their rows have been filtered out."""
        return self._replace(owners=HotKeys(self.owners.columns, {}))


def with_flags(matches: DataFrame, in_history: Column | None = None) -> DataFrame:
    """Add the ``FLAG_COLUMNS``. All are 0 on rows excluded from history, which by default are the undated rows."""
    in_history = (
        F.isnotnull("match_date")
        if in_history is None
        else F.coalesce(in_history, F.lit(False))
    )
    conditions = (
        in_history,
        in_history & is_win(),
        in_history & is_loss(),
        in_history & is_bonus(),
    )
    return matches.withColumns(
        {
            flag: condition.cast("int")
            for flag, condition in zip(FLAG_COLUMNS, conditions)
        }
    )


def mark_as_requests(rows: DataFrame) -> DataFrame:
    """Set all flags to 0 so that the rows query a history without contributing to it."""
    return rows.withColumns(dict.fromkeys(FLAG_COLUMNS, F.lit(0)))


def _chronological_order(order: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in ("match_date", *order)]


def number_history(
    rows: DataFrame, order: Sequence[str] = SEQ_ORDER, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``history_no``, a 1-based row number per wrestler, ordered by date and then ``order``."""
    return number_rows(
        rows, ["wrestler_id"], _chronological_order(order), "history_no", hot=hot
    )


def compute_running_totals(
    rows: DataFrame, sums: Mapping[str, str], order: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Return ``wrestler_id`` and running career totals for each dated row. ``sums`` maps output names to flags."""
    bouts = drop_undated(rows).select(
        "wrestler_id", "match_date", *order, *sums.values()
    )
    return add_running_sums(
        bouts, ["wrestler_id"], _chronological_order(order), sums, hot=hot
    ).select("wrestler_id", *sums)


def _merge_totals(rows: DataFrame, keys: Sequence[str], metrics: Metrics) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"{agg.sql} AS {name}")
            for name, agg in collect_aggregates(metrics).items()
        )
    )


def aggregate_metrics(
    rows: DataFrame,
    metrics: Metrics,
    order: Sequence[str] = (),
    hot: HotKeys | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row of metrics per wrestler with a dated row. The flagged rows must be the wrestler's earliest.

    ``order`` may be empty if no metric depends on it. ``keep`` names columns that are constant per wrestler.
    """
    history = drop_undated(rows)
    if order:
        numbered = number_history(
            history, order, find_hot_keys(rows, "wrestler_id") if hot is None else hot
        )
        history = numbered.withColumn("history_no", F.expr("bout * history_no"))
    keys = ["wrestler_id", *keep]
    return _merge_totals(history, keys, metrics).selectExpr(
        *keys, *to_sql_expressions(metrics)
    )


def _required_columns(metrics: Metrics, order: Sequence[str]) -> list[str]:
    extra_columns = {
        name for metric in metrics.values() for name in (*metric.reads, *metric.within)
    }
    return ["wrestler_id", "match_date", *order, *FLAG_COLUMNS, *sorted(extra_columns)]


def _group_metrics_by_scope(metrics: Metrics) -> Iterator[tuple[list[str], Metrics]]:
    for scope in sorted({metric.within for metric in metrics.values()}):
        yield ["wrestler_id", *scope], {
            name: metric for name, metric in metrics.items() if metric.within == scope
        }


def _add_metrics_by_window(
    rows: DataFrame, metrics: Metrics, order: Sequence[str]
) -> DataFrame:
    order_by = ", ".join(["_day", *(f"{name} NULLS LAST" for name in order)])
    running_bout_count = f"sum(bout) OVER (PARTITION BY wrestler_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    rows = rows.selectExpr("*", "unix_date(match_date) AS _day").selectExpr(
        "*", f"if(bout = 1, coalesce({running_bout_count}, 0), 0) AS history_no"
    )
    for keys, scoped_metrics in _group_metrics_by_scope(metrics):
        prior_days_window = (
            f"PARTITION BY {', '.join(keys)} ORDER BY _day RANGE {_PRECEDING_FRAME}"
        )
        totals = [
            f"{agg.sql} OVER ({prior_days_window}) AS {name}"
            for name, agg in collect_aggregates(scoped_metrics).items()
        ]
        rows = rows.selectExpr("*", *totals).selectExpr(
            *rows.columns, *to_sql_expressions(scoped_metrics)
        )
    return rows.drop("_day", "history_no")


def _join_timeline(
    rows: DataFrame,
    key_mapping: Mapping[str, str],
    numbered: DataFrame,
    metrics: Metrics,
    hot: HotKeys,
) -> DataFrame:
    """Join each row to the metrics as of the start of its day, using daily aggregates of the ``numbered`` histories.

    ``key_mapping`` maps the history key columns, with ``match_date`` last, to the corresponding columns of ``rows``.
    """
    prior_days_window = f"PARTITION BY {', '.join(list(key_mapping)[:-1])} ORDER BY match_date ROWS {_PRECEDING_FRAME}"
    totals = [
        f"{agg.merge}({name}) OVER ({prior_days_window}) AS {name}"
        for name, agg in collect_aggregates(metrics).items()
    ]
    running_totals = _merge_totals(numbered, list(key_mapping), metrics).selectExpr(
        *key_mapping, *totals
    )
    # Wrap the join keys in a struct to make the join null-safe.
    timeline = running_totals.selectExpr(
        f"struct({', '.join(key_mapping)}) AS _day", *to_sql_expressions(metrics)
    )
    keyed_rows = rows.withColumn(
        "_day",
        F.struct(*(F.col(column).alias(name) for name, column in key_mapping.items())),
    )
    hot = hot.on(*(f"_day.{name}" for name in hot.columns))
    return salted_join(
        keyed_rows, timeline, ["_day"], "left", spread_by=rows.columns, hot=hot
    ).drop("_day")


def _number_hot_key_bouts(
    rows: DataFrame, metrics: Metrics, order: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Project hot wrestlers' history rows to the columns the metrics need, and number them if ``order`` is given."""
    bouts = rows.filter("bout = 1").select(*_required_columns(metrics, order))
    return number_history(bouts, order, hot) if order else bouts


def _union_requested_days(bouts: DataFrame, requested_days: DataFrame) -> DataFrame:
    return bouts.unionByName(
        mark_as_requests(requested_days).withColumn("history_no", F.lit(0)),
        allowMissingColumns=True,
    )


def attach_answers(
    rows: DataFrame, answers: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of the ``answers`` lookup tables, in one shuffle by wrestler that later windows reuse.

    Each table is keyed by ``wrestler_id`` and a prefix (or all) of ``keys``. It must have a match for every row used
    downstream, since values are forward-filled in sort order. No wrestler ID may be hot.
    """
    combined = rows.withColumn("_is_row", F.lit(True))
    struct_names = [f"_answer_{i}" for i in range(len(answers))]
    for name, lookup in zip(struct_names, answers):
        lookup_keys = [key for key in ("wrestler_id", *keys) if key in lookup.columns]
        packed = lookup.select(
            *lookup_keys, F.struct(*lookup.drop(*lookup_keys).columns).alias(name)
        )
        combined = combined.unionByName(packed, allowMissingColumns=True)
    fill_window = f"PARTITION BY wrestler_id ORDER BY {', '.join(keys)}, _is_row ROWS UNBOUNDED PRECEDING"
    filled = combined.withColumns(
        {
            name: F.expr(f"last({name}, true) OVER ({fill_window})")
            for name in struct_names
        }
    )
    return filled.filter("_is_row").select(
        *rows.columns, *(f"{name}.*" for name in struct_names)
    )


def join_by_day(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a ``lookup`` table that has one row per ``wrestler_id`` and date. No wrestler ID may be hot.

    Each wrestler's lookup rows are collected into a map with at most one entry per day. The join key is then just the
    wrestler, so a side that is already partitioned by wrestler is not shuffled again.
    """
    values = F.struct(*lookup.drop("wrestler_id", "match_date").columns)
    values_by_date = F.map_from_entries(
        F.collect_list(F.struct("match_date", values))
    ).alias("_days")
    joined = rows.join(
        lookup.groupBy("wrestler_id").agg(values_by_date).hint("merge"),
        "wrestler_id",
        "left",
    )
    return joined.withColumn("_today", F.try_element_at("_days", "match_date")).select(
        *rows.columns, "_today.*"
    )


def add_metrics(
    rows: DataFrame,
    metrics: Metrics,
    order: Sequence[str],
    hot_ids: BusyIds,
    prepare: Callable[[DataFrame, BusyIds], DataFrame],
) -> DataFrame:
    """Add point-in-time metrics to every dated row, computed from its wrestler's flagged history rows.

    Hot wrestlers are split off first, and only their rows are materialized. ``prepare`` adds the expensive columns to
    each subset, given the IDs that are hot in that subset. ``order`` may be empty if no metric depends on it.
    """
    if not hot_ids.owners:
        return _add_metrics_by_window(prepare(rows, hot_ids), metrics, order)
    regular_rows = _add_metrics_by_window(
        prepare(rows.filter(~hot_ids.owners.holds_row()), hot_ids.without_owners()),
        metrics,
        order,
    )
    hot_rows = materialized = materialize(
        prepare(rows.filter(hot_ids.owners.holds_row()), hot_ids), "hot-wrestlers"
    )
    requested_days = materialized.filter("bout = 0").select(
        *_required_columns(metrics, order)
    )
    numbered = _union_requested_days(
        _number_hot_key_bouts(materialized, metrics, order, hot_ids.owners),
        requested_days,
    )
    for keys, scoped_metrics in _group_metrics_by_scope(metrics):
        key_mapping = {name: name for name in (*keys, "match_date")}
        hot_rows = _join_timeline(
            hot_rows,
            key_mapping,
            numbered,
            scoped_metrics,
            hot_ids.pairs if "opponent_id" in keys else hot_ids.owners,
        )
    return regular_rows.unionByName(hot_rows)


class Histories:
    """Flagged history rows, prepared for strict as-of joins of the given metrics.

    Requests are unioned with their wrestler's history, which avoids joining each one to every earlier row. ``hot``
    should cover the IDs that are hot in either the history or the requests.
    """

    def __init__(
        self, history: DataFrame, metrics: Metrics, order: Sequence[str], hot: HotKeys
    ):
        self.metrics = metrics
        self.order = order
        self.hot = hot.on("wrestler_id")
        history = history.select(*_required_columns(metrics, order))
        self.ordinary = history.filter(~self.hot.holds_row()) if hot else history
        self.split = (
            _number_hot_key_bouts(
                history.filter(self.hot.holds_row()), metrics, order, self.hot
            )
            if hot
            else None
        )

    def answer(self, requests: DataFrame, who: str, **suffix_by_date: str) -> DataFrame:
        """Add to each request the metrics of the wrestler in column ``who``, strictly before each given date column.

        ``suffix_by_date`` maps each date column to a suffix for its metric names. With hot IDs, ``requests`` is scanned
        more than once but never materialized.
        """
        id_type = self.ordinary.schema["wrestler_id"].dataType
        regular_rows = hot_requests = requests.withColumn(
            "_who", F.col(who).cast(id_type)
        )
        if self.hot:
            is_hot = self.hot.on("_who").holds_row()
            regular_rows = hot_requests.filter(~is_hot)
            hot_requests = hot_requests.filter(is_hot)
        hot_rows = hot_requests
        for when, suffix in suffix_by_date.items():
            metrics = {name + suffix: metric for name, metric in self.metrics.items()}
            regular_rows = self._answer_by_window(regular_rows, who, when, metrics)
            if self.hot:
                requested_days = hot_requests.selectExpr(
                    "_who AS wrestler_id", f"{when} AS match_date"
                )
                numbered = _union_requested_days(self.split, requested_days)
                hot_rows = _join_timeline(
                    hot_rows,
                    {"wrestler_id": "_who", "match_date": when},
                    numbered,
                    metrics,
                    self.hot,
                )
        return (regular_rows.unionByName(hot_rows) if self.hot else regular_rows).drop(
            "_who"
        )

    def _answer_by_window(
        self, requests: DataFrame, who: str, when: str, metrics: Metrics
    ) -> DataFrame:
        # Omit key columns from the request struct and restore them afterwards, to avoid shuffling them twice.
        keys = {"_who": "wrestler_id", who: "wrestler_id", when: "match_date"}
        request_types = dict(requests.dtypes)
        history_types = dict(self.ordinary.dtypes)
        keys = {
            name: key
            for name, key in keys.items()
            if request_types.get(name) == history_types[key]
        }
        payload = F.struct(*requests.drop(*keys).columns).alias("_request")
        keyed_requests = requests.select(
            F.col("_who").alias("wrestler_id"), F.col(when).alias("match_date"), payload
        )
        rows = self.ordinary.unionByName(
            mark_as_requests(keyed_requests), allowMissingColumns=True
        )
        request_columns = (
            (F.col(keys[name]) if name in keys else F.col("_request")[name]).alias(name)
            for name in request_types
        )
        return (
            _add_metrics_by_window(rows, metrics, self.order)
            .filter("_request IS NOT NULL")
            .select(*request_columns, *metrics)
        )


def join_metrics_asof(
    requests: DataFrame,
    history: DataFrame,
    metrics: Metrics,
    *,
    who: str,
    when: str,
    order: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """As-of join the metrics of the wrestler in ``who`` before the date in ``when``; see :class:`Histories`."""
    if hot is None:
        hot = find_hot_keys(
            history.select("wrestler_id").union(requests.select(who)), "wrestler_id"
        )
    return Histories(history, metrics, order, hot).answer(requests, who, **{when: ""})

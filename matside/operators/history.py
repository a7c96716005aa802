"""Point-in-time queries on a match table: a wrestler's prior matches and an opponent's prior record.

The functions expect a table with ``match_date``, as produced by :mod:`matside.operators.prepare`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions import form
from matside.functions.results import STRONG_RATE
from matside.functions.text import has_text
from matside.operators.prepare import drop_undated
from matside.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_per_key_set,
    grid_join,
    salted_join,
    get_top_rows,
)
from matside.operators.timeline import SEQ_ORDER, join_metrics_asof, with_flags


def select_wrestler(
    matches: DataFrame, name: str | None = None, wrestler_id: int | None = None
) -> DataFrame:
    """Select one wrestler's rows by exact name, id or both. The filter is pushed down to the file scan."""
    if name is None and wrestler_id is None:
        raise ValueError("give a name or a wrestler_id")
    if name is not None:
        matches = matches.filter(F.col("wrestler") == name)
    return (
        matches
        if wrestler_id is None
        else matches.filter(F.col("wrestler_id") == wrestler_id)
    )


def select_wrestlers(matches: DataFrame, wrestlers: DataFrame) -> DataFrame:
    """Select the rows that match ``wrestlers`` by id or exact name, flagged with ``by_id`` and ``by_name``."""
    hot_ids, hot_names = find_hot_keys_per_key_set(
        matches, ["wrestler_id"], ["wrestler"]
    )
    ids = wrestlers.select("wrestler_id", F.lit(True).alias("by_id")).distinct()
    names = (
        wrestlers.filter(has_text(F.col("wrestler")))
        .select("wrestler", F.lit(True).alias("by_name"))
        .distinct()
    )
    flagged = salted_join(
        matches, ids, ["wrestler_id"], "left", spread_by=["seq"], hot=hot_ids
    )
    flagged = salted_join(
        flagged, names, ["wrestler"], "left", spread_by=["seq"], hot=hot_names
    )
    return (
        flagged.filter(F.col("by_id") | F.col("by_name"))
        .fillna({"by_id": False, "by_name": False})
        .select(*matches.columns, "by_id", "by_name")
    )


def select_careers(
    wrestlers: DataFrame,
    matches: DataFrame,
    hot: HotKeys,
    order: Sequence[str] = SEQ_ORDER,
) -> DataFrame:
    """Select all rows for the ids in ``wrestlers``. If there are few ids, other rows are dropped before any shuffle."""
    ids = wrestlers.select("wrestler_id").distinct()
    return salted_join(
        matches, ids, ["wrestler_id"], "left_semi", spread_by=order, hot=hot
    )


def get_latest_match_dates(matches: DataFrame) -> DataFrame:
    """Return each wrestler's latest match date as ``(wrestler_id, cutoff)``, omitting those with no dated match."""
    return (
        matches.groupBy("wrestler_id")
        .agg(F.max("match_date").alias("cutoff"))
        .dropna(subset="cutoff")
    )


def filter_history_before(
    matches: DataFrame, cutoff: date | DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows dated strictly before a cutoff.

    The cutoff is either a single date or a table with ``wrestler_id`` and ``cutoff``. Each row of such a table
    is joined to all of that wrestler's earlier rows, so a match can appear once per cutoff row.
    """
    if isinstance(cutoff, date):
        return matches.filter(F.col("match_date") < F.lit(cutoff))
    hot = find_hot_keys(matches, "wrestler_id") if hot is None else hot
    joined = grid_join(
        matches, cutoff, ["wrestler_id"], hot, find_hot_keys(cutoff, "wrestler_id")
    )
    return joined.filter(F.col("match_date") < F.col("cutoff"))


def filter_before_latest_day(matches: DataFrame) -> DataFrame:
    """Return each wrestler's rows dated before their latest match date."""
    joined = salted_join(
        matches, get_latest_match_dates(matches), ["wrestler_id"], spread_by=["seq"]
    )
    return joined.filter(F.col("match_date") < F.col("cutoff")).select(*matches.columns)


def get_last_n_matches(history: DataFrame, n: int) -> DataFrame:
    """Return each wrestler's last ``n`` dated rows; ``recency`` is 1 for the most recent."""
    return get_top_rows(
        drop_undated(history),
        ["wrestler_id"],
        [F.desc("match_date"), F.desc("seq")],
        n,
        "recency",
    )


def with_opponent_rate_asof(
    requests: DataFrame,
    matches: DataFrame,
    date_column: str = "match_date",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the match count and win rate of each request's ``opponent_id`` before the date in ``date_column``.

    ``opponent_matches`` and ``opponent_win_rate`` come from the opponent's own rows, so a bout does not have to be
    recorded for both wrestlers. Both columns are null for an opponent with no history.
    """
    metrics = {
        "opponent_matches": form.MATCHES,
        "opponent_win_rate": form.NULLABLE_WIN_RATE,
    }
    joined = join_metrics_asof(
        requests,
        with_flags(matches),
        metrics,
        who="opponent_id",
        when=date_column,
        hot=hot,
    )
    return joined.withColumn("opponent_matches", F.nullifzero("opponent_matches"))


def filter_strong_opponent_matches(
    history: DataFrame,
    matches: DataFrame,
    threshold: float = STRONG_RATE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the history rows whose opponent had a win rate of at least ``threshold`` before the match date."""
    return with_opponent_rate_asof(history, matches, hot=hot).filter(
        F.col("opponent_win_rate") >= threshold
    )

"""Point-in-time features for both wrestlers in a bout, computed as of the previous day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions import form
from matside.functions.dates import season_from_date
from matside.functions.results import NEUTRAL_RATE, STRONG_RATE, is_decided, is_win
from matside.operators.history import select_careers
from matside.operators.prefilter import split_by_keys
from matside.operators.prepare import drop_undated
from matside.operators.schedule import compute_daily_schedule_strength
from matside.operators.skew import salted_join
from matside.operators.timeline import (
    SEQ_ORDER,
    BusyIds,
    Histories,
    add_metrics,
    mark_as_requests,
    attach_answers,
    join_by_day,
    with_flags,
)
from matside.schemas import FEATURE_COLUMNS
from matside.sources.scratch import materialize
from matside.sources.tables import single_row_df

_SHORT, _LONG = 5, 10

# Metrics over the wrestler's own history. The last two are additional model inputs.
_OWN = {
    "win_streak": form.WIN_STREAK,
    "loss_streak": form.LOSS_STREAK,
    "recent_win_rate_5": form.RollingMetrics(_SHORT).win_rate,
    "recent_win_rate_10": form.RollingMetrics(_LONG).win_rate,
    "recent_bonus_rate": form.RollingMetrics(_SHORT).bonus_rate,
    "weighted_recent_performance": form.WEIGHTED_WIN_RATE,
    "days_since_last_match": form.REST_DAYS,
    "matches_this_season": form.MATCHES.per("season"),
    "season_win_rate": form.WIN_RATE.per("season"),
    "career_win_rate": form.WIN_RATE,
    "performance_vs_strong": form.win_rate_where("opponent_was_strong"),
    "h2h_matches": form.MATCHES.per("opponent_id"),
    "h2h_win_rate": form.WIN_RATE.per("opponent_id"),
    "h2h_last_result": form.LAST_RESULT.per("opponent_id"),
    "career_matches": form.MATCHES,
    "career_bonus_rate": form.BONUS_RATE,
}

# Counts over the opponent's history. They take fewer shuffle bytes than the rates derived from them.
_OPPONENT = {
    "opponent_career_matches": form.MATCHES,
    "opponent_wins": form.WINS,
    "opponent_bonuses": form.BONUSES,
    "opponent_recent_wins": form.RollingMetrics(_SHORT).wins,
}

# Features derived from other columns.
_SCHEDULE = {
    "opponent_avg_win_rate": f"coalesce(recent_strength, {NEUTRAL_RATE}D)",
    "strength_of_schedule": f"coalesce(overall_strength, {NEUTRAL_RATE}D)",
}
_OPPONENT_RATE = "try_divide(opponent_wins, opponent_career_matches)"
_OPPONENT_FORM = f"coalesce(try_divide(opponent_recent_wins, least(opponent_career_matches, {_SHORT})), {NEUTRAL_RATE}D)"
_DERIVED = {
    **_SCHEDULE,
    "opponent_known_rate": _OPPONENT_RATE,
    "opponent_recent_win_rate": _OPPONENT_FORM,
    "opponent_career_win_rate": f"coalesce({_OPPONENT_RATE}, {NEUTRAL_RATE}D)",
    "opponent_career_bonus_rate": "coalesce(try_divide(opponent_bonuses, opponent_career_matches), 0D)",
    "form_differential": f"recent_win_rate_5 - {_OPPONENT_FORM}",
    "recent_momentum": "recent_win_rate_5 - recent_win_rate_10",
}
_DEPENDS_ON = {
    "performance_vs_strong": ("opponent_wins", "opponent_career_matches"),
    "opponent_known_rate": ("opponent_wins", "opponent_career_matches"),
    "opponent_recent_win_rate": ("opponent_recent_wins", "opponent_career_matches"),
    "opponent_career_win_rate": ("opponent_wins", "opponent_career_matches"),
    "opponent_career_bonus_rate": ("opponent_bonuses", "opponent_career_matches"),
    "form_differential": (
        "recent_win_rate_5",
        "opponent_recent_wins",
        "opponent_career_matches",
    ),
    "recent_momentum": ("recent_win_rate_5", "recent_win_rate_10"),
}

_BOUT_KEYS = ("wrestler_id", "opponent_id", "season", "match_date")


def _prepare_history(
    matches: DataFrame, order: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select the columns that features need, plus the SQL expressions in ``extra_exprs``, and add outcome flags."""
    outcome_columns = ("result", "result_type")
    return with_flags(
        matches.selectExpr(*_BOUT_KEYS, *order, *outcome_columns, *extra_exprs)
    ).drop(*outcome_columns)


def _compute_features(
    rows: DataFrame,
    history: DataFrame,
    names: Sequence[str],
    order: Sequence[str],
    hot_ids: BusyIds,
    strong_rate: float,
    columns: Sequence[str] = ("payload.*",),
) -> DataFrame:
    """Return ``columns`` and the named features for rows flagged ``wanted``. Undated rows get null features.

    ``rows`` holds the full history, with outcome flags, of every wrestler with a ``wanted`` row, and ``history``
    holds their opponents' history. The plan includes only the shuffles that the named features require.
    """
    required = {
        *names,
        *(dependency for name in names for dependency in _DEPENDS_ON.get(name, ())),
    }
    own_metrics, opponent_metrics = (
        {name: metrics[name] for name in metrics if name in required}
        for metrics in (_OWN, _OPPONENT)
    )
    opponent_histories = (
        Histories(history, opponent_metrics, order, hot_ids.either)
        if opponent_metrics
        else None
    )

    def with_opponent_metrics(bouts: DataFrame, hot: BusyIds) -> DataFrame:
        join_keys = ["wrestler_id", "match_date"]
        input_columns = bouts.columns
        daily_tables = (
            [compute_daily_schedule_strength(bouts, history, order, hot, _SHORT)]
            if required & _SCHEDULE.keys()
            else []
        )
        if hot.owners:
            bouts = (
                opponent_histories.answer(bouts, "opponent_id", match_date="")
                if opponent_histories
                else bouts
            )
            for table in daily_tables:
                bouts = salted_join(
                    bouts,
                    table,
                    join_keys,
                    "left",
                    spread_by=input_columns,
                    hot=hot.owners,
                )
        else:
            # Look up opponent metrics using only the key columns, so the payload is shuffled once.
            if opponent_histories:
                opponent_stats = opponent_histories.answer(
                    bouts.select(*join_keys, "opponent_id"),
                    "opponent_id",
                    match_date="",
                )
                bouts = attach_answers(
                    bouts, [opponent_stats], ["match_date", "opponent_id"]
                )
            for table in daily_tables:
                bouts = join_by_day(bouts, table)
        if "performance_vs_strong" in own_metrics:
            bouts = bouts.withColumn(
                "opponent_was_strong", F.expr(_OPPONENT_RATE) >= strong_rate
            )
        return bouts

    result = add_metrics(
        rows, own_metrics, order, hot_ids, with_opponent_metrics
    ).filter("wanted")
    feature_exprs = (
        f"if(match_date IS NULL, NULL, double({_DERIVED.get(name, name)})) AS {name}"
        for name in names
    )
    return result.selectExpr(*columns, *feature_exprs)


def match_features(
    matches: DataFrame,
    names: Sequence[str] = FEATURE_COLUMNS,
    *,
    keep: Sequence[str] | None = None,
    order: Sequence[str] = SEQ_ORDER,
    strong_rate: float = STRONG_RATE,
) -> DataFrame:
    """Add features to every match row using only results from earlier dates. ``keep`` limits the passthrough columns."""
    keep = keep or matches.columns
    payload_columns = [name for name in keep if name not in (*_BOUT_KEYS, *order)]
    payload_exprs = (
        [f"struct({', '.join(payload_columns)}) AS payload"] if payload_columns else []
    )
    rows = _prepare_history(matches, order, *payload_exprs, "true AS wanted")
    columns = [f"payload.{name}" if name in payload_columns else name for name in keep]
    return _compute_features(
        rows,
        rows.drop("payload", "wanted"),
        names,
        order,
        BusyIds.of(matches),
        strong_rate,
        columns,
    )


def compute_pairing_features(
    pairings: DataFrame, matches: DataFrame, names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute features for hypothetical bouts between ``wrestler_id`` and ``opponent_id`` on ``bout_date``.

    Pairings use the same plan as match rows, but are excluded from the history and so do not affect each other.
    Careers other than those of the paired wrestlers and their opponents are filtered out before any shuffle.
    """
    requests = mark_as_requests(
        pairings.selectExpr(
            "wrestler_id",
            "opponent_id",
            "bout_date AS match_date",
            "struct(*) AS payload",
            "true AS wanted",
        )
    ).withColumn("season", season_from_date(F.col("match_date")))
    history = _prepare_history(matches, SEQ_ORDER)
    hot_ids = BusyIds.of(history.unionByName(requests, allowMissingColumns=True))
    candidates, _ = split_by_keys(history, pairings, ["wrestler_id"])
    careers = materialize(
        select_careers(pairings, candidates, hot_ids.owners), "paired-careers"
    )
    rows = careers.unionByName(requests, allowMissingColumns=True)
    opponent_history, _ = split_by_keys(
        history, rows.selectExpr("opponent_id AS wrestler_id"), ["wrestler_id"]
    )
    return _compute_features(
        rows, opponent_history, names, SEQ_ORDER, hot_ids, STRONG_RATE
    )


def find_affected_wrestlers(
    matches: DataFrame, changes: DataFrame, order: Sequence[str], hot_ids: BusyIds
) -> DataFrame:
    """Return the wrestlers whose dated rows may be affected by ``changes``, with the earliest such date as ``since``.

    ``changes`` has the ``wrestler_id`` and ``match_date`` of every inserted, updated or deleted row. A change
    affects that wrestler's rows from that date on. It also changes their win rate as an opponent from the next
    day, which affects everyone who faced them, starting on the later of that day and the date of their bout.
    Changes propagate no further, because features depend on opponents' results but never on their features.
    Wrestlers with no match on or after ``since`` are excluded.
    """
    earliest_changes = (
        drop_undated(changes)
        .groupBy("wrestler_id")
        .agg(F.expr("min(match_date) AS since"))
    )
    rate_changes = earliest_changes.selectExpr(
        "wrestler_id AS opponent_id", "date_add(since, 1) AS moved"
    )
    bouts = salted_join(
        drop_undated(matches),
        rate_changes,
        ["opponent_id"],
        "left",
        spread_by=order,
        hot=hot_ids.opponents,
    )
    return (
        bouts.selectExpr(
            "wrestler_id",
            "match_date",
            "nvl2(moved, greatest(moved, match_date), NULL) AS since",
        )
        .unionByName(earliest_changes, allowMissingColumns=True)
        .groupBy("wrestler_id")
        .agg(F.expr("min(since) AS since"), F.expr("max(match_date) AS last_date"))
        .filter("last_date >= since")
        .drop("last_date")
    )


def recompute_affected_features(
    matches: DataFrame, changes: DataFrame, keep: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Recompute features for the rows that may be affected by ``changes``, the rows upserted into ``matches``.

    Only wrestlers from :func:`find_affected_wrestlers` are recomputed. Undated changes are returned with null features.
    """
    hot_ids = BusyIds.of(matches)
    affected = materialize(
        find_affected_wrestlers(matches, changes, order, hot_ids), "affected"
    )
    careers = salted_join(
        drop_undated(matches),
        affected,
        ["wrestler_id"],
        spread_by=order,
        hot=hot_ids.owners,
    )
    rows = _prepare_history(
        careers,
        order,
        f"struct({', '.join(keep)}) AS payload",
        "match_date >= since AS wanted",
    )
    rows = materialize(rows, "affected-careers")
    history = select_careers(
        rows.selectExpr("opponent_id AS wrestler_id"),
        _prepare_history(matches, order),
        hot_ids.owners,
        order,
    )
    undated = changes.filter("match_date IS NULL").select(*keep)
    recomputed = _compute_features(
        rows, history, FEATURE_COLUMNS, order, hot_ids, STRONG_RATE
    )
    return recomputed.unionByName(undated, allowMissingColumns=True)


def correlate_features_with_outcome(
    features: DataFrame, names: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute each feature's mean in wins and in losses, standard deviation and correlation with winning."""
    won, value = F.col("won"), F.col("value")
    feature_values = (
        drop_undated(features)
        .filter(is_decided())
        .select(
            is_win().cast("double").alias("won"),
            F.posexplode(F.array(*names)).alias("feature_no", "value"),
        )
        .filter(value.isNotNull())
    )
    # Floating-point error gives a constant column a tiny nonzero variance, so compare min and max instead.
    has_variance = (F.min(value) < F.max(value)) & (F.min(won) < F.max(won))
    correlation = F.try_divide(
        F.covar_samp(value, won), F.stddev_samp(value) * F.stddev_samp(won)
    )
    summary = feature_values.groupBy("feature_no").agg(
        F.count("*").alias("n"),
        F.avg(F.when(won == 1, value)).alias("mean_in_wins"),
        F.avg(F.when(won == 0, value)).alias("mean_in_losses"),
        F.stddev_samp(value).alias("std_dev"),
        F.when(has_variance, correlation).alias("correlation"),
    )
    indexed_names = F.posexplode(F.lit(list(names))).alias("feature_no", "feature")
    feature_index = single_row_df(features.sparkSession).select(indexed_names)
    return (
        feature_index.join(summary, "feature_no", "left")
        .drop("feature_no")
        .fillna({"n": 0})
    )

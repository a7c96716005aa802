"""Form and schedule metrics at a cutoff, one row per wrestler.

Every function takes a DataFrame with ``match_date``, and a ``cutoff`` that is one of:

* a date: metrics are computed for every wrestler with dated rows, using only rows strictly before it;
* a DataFrame with ``wrestler_id`` and ``cutoff``: metrics are added to each row and its other columns are preserved;
* ``None``: the full history is used.

The exception is the snapshot, which treats ``None`` as each wrestler's latest match date.
A wrestler without history gets the metric's default instead of being dropped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.functions import form
from matside.functions.results import ELITE_RATE, NEUTRAL_RATE, STRONG_RATE, safe_divide
from matside.operators.history import (
    select_careers,
    filter_history_before,
    get_latest_match_dates,
    with_opponent_rate_asof,
)
from matside.operators.prepare import drop_undated
from matside.operators.skew import (
    HotKeys,
    find_hot_keys,
    grid_join,
    number_rows,
    salted_join,
    materialize_if_skewed,
    get_top_rows,
)
from matside.operators.timeline import (
    FLAG_COLUMNS,
    SEQ_ORDER,
    BusyIds,
    Histories,
    aggregate_metrics,
    join_metrics_asof,
    number_history,
    compute_running_totals,
    with_flags,
)
from matside.sources.scratch import materialize

# Default window size for recent form, in bouts.
RECENT_BOUTS = 5

# Window sizes in bouts: roughly a tournament, half a season and two seasons.
FORM_WINDOWS = (RECENT_BOUTS, 15, 50)

# Largest window computed in the same pass as the other metrics. Each bout in the window adds one aggregate.
_MAX_RING_BOUTS = 16

Cutoff = date | DataFrame | None

_STREAK_METRICS = {"win_streak": form.WIN_STREAK, "loss_streak": form.LOSS_STREAK}
_VS_STRONG_METRICS = {
    "performance_vs_strong": form.win_rate_where("opponent_was_strong")
}
_CUTOFF_KEYS = ["wrestler_id", "cutoff"]
_RECENT_FORM_DEFAULTS = {
    "recent_win_rate": NEUTRAL_RATE,
    "recent_bonus_rate": 0.0,
    "recent_match_count": 0,
}


def _compute_metrics_at_cutoff(
    matches: DataFrame, cutoff: Cutoff, metrics: form.Metrics, order: Sequence[str] = ()
) -> DataFrame:
    if isinstance(cutoff, DataFrame):
        requested_ids = cutoff.select("wrestler_id")
        hot_keys = find_hot_keys(
            matches.select("wrestler_id").union(requested_ids), "wrestler_id"
        )
        history = with_flags(select_careers(requested_ids, matches, hot_keys))
        return join_metrics_asof(
            cutoff,
            history,
            metrics,
            who="wrestler_id",
            when="cutoff",
            order=order,
            hot=hot_keys,
        )
    before_cutoff = None if cutoff is None else F.col("match_date") < F.lit(cutoff)
    return aggregate_metrics(with_flags(matches, before_cutoff), metrics, order)


def _join_results_to_cutoffs(
    cutoffs: DataFrame, results: DataFrame, defaults: dict[str, float], *extra_keys: str
) -> DataFrame:
    """Left-join ``results`` to ``cutoffs`` on wrestler, cutoff and ``extra_keys``, filling nulls with ``defaults``."""
    joined = salted_join(
        cutoffs,
        results,
        [*_CUTOFF_KEYS, *extra_keys],
        "left",
        spread_by=cutoffs.columns,
    )
    return joined.fillna(defaults).select(*cutoffs.columns, *defaults)


def _recent_metrics(n: int) -> form.Metrics:
    """Return the recent form metrics, or an empty dict if ``n`` is large enough to bloat the query plan."""
    if n > _MAX_RING_BOUTS:
        return {}
    rolling = form.RollingMetrics(n)
    return dict(
        zip(
            _RECENT_FORM_DEFAULTS, (rolling.win_rate, rolling.bonus_rate, rolling.count)
        )
    )


def _recent_form_columns(bouts: Column, wins: Column, bonuses: Column) -> list[Column]:
    values = (safe_divide(wins, bouts), safe_divide(bonuses, bouts, 0.0), bouts)
    return [value.alias(name) for value, name in zip(values, _RECENT_FORM_DEFAULTS)]


def _aggregate_recent_form(
    flagged: DataFrame, n: int, order: Sequence[str]
) -> DataFrame:
    newest_first = [F.desc_nulls_first(name) for name in ("bout", "match_date", *order)]
    recent_rows = get_top_rows(
        drop_undated(flagged), ["wrestler_id"], newest_first, n, "recency"
    )
    return recent_rows.groupBy("wrestler_id").agg(
        *_recent_form_columns(F.sum("bout"), F.sum("win"), F.sum("bonus"))
    )


def _compute_large_window_form(
    matches: DataFrame, cutoff: Cutoff, n: int, order: Sequence[str]
) -> DataFrame:
    """Compute recent form with a query plan whose size does not depend on ``n``."""
    if isinstance(cutoff, DataFrame):
        return compute_recent_form_by_window(
            matches, cutoff.withColumn("_last_n", F.lit(n)), "_last_n", order
        ).drop("_last_n")
    before_cutoff = None if cutoff is None else F.col("match_date") < F.lit(cutoff)
    return _aggregate_recent_form(with_flags(matches, before_cutoff), n, order)


def compute_career_record(matches: DataFrame, cutoff: Cutoff = None) -> DataFrame:
    """Compute ``matches``, ``wins``, ``win_rate`` and ``bonus_rate`` in one pass."""
    metrics = {
        "matches": form.MATCHES,
        "wins": form.WINS,
        "win_rate": form.WIN_RATE,
        "bonus_rate": form.BONUS_RATE,
    }
    return _compute_metrics_at_cutoff(matches, cutoff, metrics)


def win_rate(matches: DataFrame, cutoff: Cutoff = None) -> DataFrame:
    """Compute wins divided by all bouts, including no-contests. Defaults to 0.5 without history."""
    return _compute_metrics_at_cutoff(matches, cutoff, {"win_rate": form.WIN_RATE})


def bonus_rate(matches: DataFrame, cutoff: Cutoff = None) -> DataFrame:
    """Compute the share of bouts, won or lost, that ended with bonus points. Defaults to 0 without history."""
    return _compute_metrics_at_cutoff(matches, cutoff, {"bonus_rate": form.BONUS_RATE})


def weighted_win_rate(
    matches: DataFrame, cutoff: Cutoff = None, weight: Column | None = None
) -> DataFrame:
    """Compute the recency-weighted win rate, with weights rising from 1 for the first bout to e for the last.

    Defaults to 0.5 without history. Passing a per-row ``weight`` adds ``custom_win_rate``, which is null when the
    weights in a wrestler's history sum to zero.
    """
    metrics = {"weighted_win_rate": form.WEIGHTED_WIN_RATE}
    if weight is not None:
        matches = matches.withColumn("custom_weight", weight.cast("double"))
        metrics["custom_win_rate"] = form.win_rate_weighted_by("custom_weight")
    return _compute_metrics_at_cutoff(matches, cutoff, metrics, SEQ_ORDER)


def compute_streaks(matches: DataFrame, cutoff: Cutoff = None) -> DataFrame:
    """Compute the active win and loss streaks at the cutoff. Any other result code resets both."""
    return _compute_metrics_at_cutoff(matches, cutoff, _STREAK_METRICS, SEQ_ORDER)


def compute_recent_performance(
    matches: DataFrame, cutoff: Cutoff = None, n: int = RECENT_BOUTS
) -> DataFrame:
    """Compute the win rate, bonus rate and bout count over the last ``n`` bouts.

    These default to 0.5, 0 and 0 without history. Small windows take a single pass over the history; large windows
    use a fixed-size query plan.
    """
    if metrics := _recent_metrics(n):
        return _compute_metrics_at_cutoff(matches, cutoff, metrics, SEQ_ORDER)
    return _compute_large_window_form(matches, cutoff, n, SEQ_ORDER)


def compute_recent_form_by_window(
    matches: DataFrame,
    cutoffs: DataFrame,
    window_column: str = "last_n",
    order: Sequence[str] = SEQ_ORDER,
) -> DataFrame:
    """Compute the :func:`compute_recent_performance` metrics with a per-row window size from ``window_column``.

    Window totals are the running totals at the cutoff minus those before the window's first bout, so each window
    costs one lookup regardless of size. A size that is null or below 1 gives an empty window.
    """
    requests = (
        cutoffs.select(*_CUTOFF_KEYS, F.col(window_column).alias("last_n"))
        .filter("last_n > 0")
        .distinct()
    )
    totals = {"bout": form.MATCHES, "win": form.WINS, "bonus": form.BONUSES}
    end_totals = _compute_metrics_at_cutoff(
        matches, requests, {f"{flag}_total": total for flag, total in totals.items()}
    )

    hot_keys = find_hot_keys(matches, "wrestler_id")
    careers = with_flags(select_careers(cutoffs, matches, hot_keys, order))
    start_totals = compute_running_totals(
        careers, {f"{flag}_before": flag for flag in totals}, order, hot_keys
    )
    windows = end_totals.withColumn(
        "bout_before", F.expr("greatest(bout_total - last_n, 0)")
    )
    windows = windows.join(start_totals, ["wrestler_id", "bout_before"], "left")
    window_totals = (
        F.expr(f"{flag}_total - coalesce({flag}_before, 0)") for flag in totals
    )
    results = windows.select(
        *_CUTOFF_KEYS,
        F.col("last_n").alias(window_column),
        *_recent_form_columns(*window_totals),
    )
    return _join_results_to_cutoffs(
        cutoffs, results, _RECENT_FORM_DEFAULTS, window_column
    )


def compute_season_form(
    matches: DataFrame, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Pre-aggregate the inputs of :func:`compute_current_form` per wrestler and season.

    This allows incremental updates, since only the affected season has to be recomputed after a change.
    """
    metrics = {
        "matches": form.MATCHES,
        "wins": form.WINS,
        "last_match_date": form.LAST_MATCH_DATE,
        **_STREAK_METRICS,
    }
    rates = {
        f"rate_{n}": form.RollingMetrics(n).win_rate for n in range(1, RECENT_BOUTS + 1)
    }
    last_wins = ", ".join(
        f"rint({rate} * least({n}, matches))" for n, rate in enumerate(rates, 1)
    )
    # Use a composite key so that each season is aggregated separately.
    seasons = with_flags(matches).withColumn(
        "wrestler_id", F.struct("wrestler_id", "season")
    )
    aggregated = aggregate_metrics(seasons, metrics | rates, order)
    return aggregated.selectExpr(
        "wrestler_id.*", *metrics, f"array({last_wins}) last_wins"
    )


def compute_current_form(seasons: DataFrame) -> DataFrame:
    """Roll up :func:`compute_season_form` into each wrestler's record, recent form and streaks after their last bout."""
    over_later_seasons = "OVER (PARTITION BY wrestler_id ORDER BY season DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later_totals = (
        f"coalesce(sum({name}) {over_later_seasons}, 0) AS later_{name}"
        for name in ("matches", *_STREAK_METRICS)
    )
    recent_wins = (
        f"sum(get(last_wins, int(greatest({RECENT_BOUTS - 1} - later_matches, -1))))"
    )
    return (
        seasons.selectExpr("*", *later_totals)
        .groupBy("wrestler_id")
        .agg(
            F.expr("sum(matches) AS matches"),
            F.expr("max(last_match_date) AS last_match_date"),
            F.expr("sum(wins) / sum(matches) AS win_rate"),
            F.expr(
                f"{recent_wins} / least(sum(matches), {RECENT_BOUTS}) AS recent_win_rate"
            ),
            # An end-of-season streak carries over only if every later bout extended it.
            *(
                F.expr(f"sum(if(later_{name} = later_matches, {name}, 0)) AS {name}")
                for name in _STREAK_METRICS
            ),
        )
    )


def _aggregate_strength(opponent_rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    rated_count = F.expr("sum(if(rate IS NULL, 0, times))")
    return opponent_rates.groupBy(*keys).agg(
        F.sum("times").alias("listed"),
        rated_count.alias("rated"),
        safe_divide(F.expr("sum(times * rate)"), rated_count).alias("average_strength"),
    )


def _compute_strength_at_cutoffs(
    cutoffs: DataFrame, opponents: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add average opponent strength to ``cutoffs``, given the ``opponents`` of each distinct wrestler and cutoff."""
    opponent_counts = opponents.groupBy(*_CUTOFF_KEYS, "opponent_id").agg(
        F.count("opponent_id").alias("times")
    )
    metrics = {"rate": form.NULLABLE_WIN_RATE}
    rated = join_metrics_asof(
        materialize(opponent_counts, "opponents"),
        with_flags(matches),
        metrics,
        who="opponent_id",
        when="cutoff",
    )
    defaults = {"listed": 0, "rated": 0, "average_strength": NEUTRAL_RATE}
    return _join_results_to_cutoffs(
        cutoffs, _aggregate_strength(rated, _CUTOFF_KEYS), defaults
    )


def compute_opponent_average_strength(
    opponents: DataFrame, matches: DataFrame, cutoff: Cutoff = None
) -> DataFrame:
    """Compute the mean win rate of each wrestler's listed opponents as of the cutoff.

    ``opponents`` has ``wrestler_id`` and ``opponent_id``; a null opponent only ensures that the wrestler appears in
    the result. An opponent listed twice counts twice. Opponents without history are excluded, and the mean defaults
    to 0.5 if none remain.
    """
    if isinstance(cutoff, DataFrame):
        sides = opponents.drop("cutoff"), cutoff.select(*_CUTOFF_KEYS).distinct()
        opponents_by_cutoff = grid_join(
            *sides,
            ["wrestler_id"],
            *(find_hot_keys(side, "wrestler_id") for side in sides),
        )
        return _compute_strength_at_cutoffs(cutoff, opponents_by_cutoff, matches)
    rates = _compute_metrics_at_cutoff(
        matches, cutoff, {"rate": form.NULLABLE_WIN_RATE}
    ).withColumnRenamed("wrestler_id", "opponent_id")
    opponent_counts = opponents.groupBy("wrestler_id", "opponent_id").agg(
        F.count("opponent_id").alias("times")
    )
    hot_keys = find_hot_keys(opponents, "opponent_id")
    rated = salted_join(
        opponent_counts,
        rates,
        ["opponent_id"],
        "left",
        spread_by=["wrestler_id"],
        hot=hot_keys,
    )
    return _aggregate_strength(rated, ["wrestler_id"])


def strength_of_schedule(matches: DataFrame, cutoff: Cutoff = None) -> DataFrame:
    """Apply :func:`compute_opponent_average_strength` to the opponents of all bouts before the cutoff."""
    if isinstance(cutoff, DataFrame):
        strengths = _compute_strength_at_cutoffs(
            cutoff,
            filter_history_before(matches, cutoff.select(*_CUTOFF_KEYS).distinct()),
            matches,
        )
    else:
        before_cutoff = (
            F.lit(True) if cutoff is None else F.col("match_date") < F.lit(cutoff)
        )
        opponents = drop_undated(matches).select(
            "wrestler_id",
            F.when(before_cutoff, F.col("opponent_id")).alias("opponent_id"),
        )
        strengths = compute_opponent_average_strength(opponents, matches, cutoff)
    aliases = ("average_strength AS strength_of_schedule", "rated AS rated_matches")
    return strengths.selectExpr("*", *aliases).drop(
        "listed", "rated", "average_strength"
    )


def performance_vs_strong(
    matches: DataFrame,
    cutoff: Cutoff = None,
    thresholds: Sequence[float] = (STRONG_RATE,),
) -> DataFrame:
    """Compute, per wrestler and threshold, the win rate against opponents whose pre-bout win rate met the threshold.

    ``performance`` is 0.5 without such bouts. ``literal_performance`` allows comparison with legacy figures,
    which scored every such bout as a loss: it is 0 if there are any, otherwise 0.5.
    """
    bouts = matches.select(
        "seq", "wrestler_id", "opponent_id", "match_date", "result", "result_type"
    )
    flags, metrics, threshold_structs = {}, {}, []
    for index, threshold in enumerate(thresholds):
        flag = f"strong_{index}"
        flags[flag] = F.col("opponent_win_rate") >= threshold
        metrics |= {
            f"{flag}_rows": form.match_count_where(flag),
            f"{flag}_rate": form.win_rate_where(flag),
        }
        threshold_structs.append(
            f"struct({threshold}D AS threshold, {flag}_rows AS strong_matches, {flag}_rate AS performance)"
        )
    return (
        _compute_metrics_at_cutoff(
            with_opponent_rate_asof(bouts, matches).withColumns(flags), cutoff, metrics
        )
        .selectExpr("*", f"inline(array({', '.join(threshold_structs)}))")
        .drop(*metrics)
        .withColumn(
            "literal_performance",
            F.when(F.col("strong_matches") > 0, 0.0).otherwise(NEUTRAL_RATE),
        )
    )


def _wrestler_metrics(recent_bouts: int) -> form.Metrics:
    """Return the snapshot metrics that do not depend on opponents' records."""
    return {
        "history_matches": form.MATCHES,
        **_STREAK_METRICS,
        "win_rate": form.WIN_RATE,
        "weighted_win_rate": form.WEIGHTED_WIN_RATE,
        "bonus_rate": form.BONUS_RATE,
        **_recent_metrics(recent_bouts),
    }


def _materialize_opponent_rates(
    matches: DataFrame,
    cutoffs: DataFrame,
    planned: DataFrame | None,
    order: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Materialize every opponent ``rate`` needed for the given distinct wrestler and cutoff pairs in one as-of join.

    Rows with a null ``cutoff`` are the requested wrestlers' bouts, with the rate as of the match date. The other rows
    count past (``met``) and ``planned`` bouts against each opponent, with the rate as of the cutoff.
    """
    bouts = drop_undated(with_flags(matches)).select(
        "wrestler_id", "opponent_id", "match_date", *order, *FLAG_COLUMNS
    )
    latest_cutoffs = cutoffs.groupBy("wrestler_id").agg(
        F.max("cutoff").alias("horizon")
    )
    careers = salted_join(
        bouts, latest_cutoffs, ["wrestler_id"], spread_by=order, hot=hot_keys
    ).filter("match_date < horizon")
    careers = materialize(careers.drop("horizon"), "careers")

    # Join fan-out is bounded because a wrestler has at most one cutoff per calendar day.
    prior_bouts = salted_join(
        careers, cutoffs, ["wrestler_id"], spread_by=order, hot=hot_keys
    ).filter("match_date < cutoff")
    matchups = prior_bouts.selectExpr(*_CUTOFF_KEYS, "opponent_id", "1 AS met")
    opponents = careers.select("opponent_id")
    if planned is not None:
        planned = planned.filter("opponent_id IS NOT NULL")
        matchups = matchups.union(planned.selectExpr(*_CUTOFF_KEYS, "opponent_id", "0"))
        opponents = opponents.union(planned.select("opponent_id"))
    opponent_counts = matchups.groupBy(*_CUTOFF_KEYS, "opponent_id").agg(
        F.expr("sum(met) AS met"), F.expr("sum(1 - met) AS planned")
    )
    requests = careers.unionByName(
        opponent_counts.withColumn("match_date", F.col("cutoff")),
        allowMissingColumns=True,
    )

    hot_keys |= find_hot_keys(matchups, "opponent_id")
    opponent_history = select_careers(
        opponents.toDF("wrestler_id"), bouts, hot_keys, order
    )
    metrics = {"rate": form.NULLABLE_WIN_RATE}
    return materialize(
        join_metrics_asof(
            requests,
            opponent_history,
            metrics,
            who="opponent_id",
            when="match_date",
            hot=hot_keys,
        ),
        "rated",
    )


def _compute_snapshot_at_cutoffs(
    matches: DataFrame,
    cutoffs: DataFrame,
    planned: DataFrame | None,
    order: Sequence[str],
    recent_bouts: int,
    strong_rate: float,
) -> DataFrame:
    """Compute a snapshot for each row of ``cutoffs``.

    Only the requested wrestlers and their opponents are shuffled, and one as-of join computes all career metrics.
    """
    hot_keys = find_hot_keys(
        matches.select("wrestler_id").union(cutoffs.select("wrestler_id")),
        "wrestler_id",
    )
    rated = _materialize_opponent_rates(
        matches, cutoffs.select(*_CUTOFF_KEYS).distinct(), planned, order, hot_keys
    )

    careers = rated.filter("cutoff IS NULL").withColumn(
        "opponent_was_strong", F.col("rate") >= strong_rate
    )
    metrics = _wrestler_metrics(recent_bouts)
    snapshot = join_metrics_asof(
        cutoffs,
        careers,
        metrics | _VS_STRONG_METRICS,
        who="wrestler_id",
        when="cutoff",
        order=order,
        hot=hot_keys,
    )
    if recent_bouts > _MAX_RING_BOUTS:
        snapshot = _compute_large_window_form(
            matches, materialize(snapshot, "snapshot"), recent_bouts, order
        )

    weights = {"strength_of_schedule": "met"} | (
        {} if planned is None else {"planned_opponent_strength": "planned"}
    )
    means = (
        safe_divide(F.expr(f"sum({weight} * rate)"), F.sum(weight)).alias(name)
        for name, weight in weights.items()
    )
    strengths = (
        rated.filter("cutoff IS NOT NULL AND rate IS NOT NULL")
        .groupBy(*_CUTOFF_KEYS)
        .agg(*means)
    )
    snapshot = salted_join(
        snapshot,
        strengths,
        _CUTOFF_KEYS,
        "left",
        spread_by=cutoffs.columns,
        hot=hot_keys,
    )
    schedule_column, *planned_columns = weights
    columns = (
        *cutoffs.columns,
        *(metrics | _RECENT_FORM_DEFAULTS),
        schedule_column,
        *_VS_STRONG_METRICS,
        *planned_columns,
    )
    return snapshot.fillna(dict.fromkeys(weights, NEUTRAL_RATE)).select(*columns)


def wrestler_snapshot(
    matches: DataFrame,
    cutoff: Cutoff = None,
    *,
    order: Sequence[str] = SEQ_ORDER,
    recent_bouts: int = RECENT_BOUTS,
    strong_rate: float = ELITE_RATE,
) -> DataFrame:
    """Compute all metrics at the cutoff.

    Without a cutoff, each wrestler with dated rows is evaluated on the bouts before their latest match date.
    """
    if isinstance(cutoff, DataFrame):
        return _compute_snapshot_at_cutoffs(
            matches, cutoff, None, order, recent_bouts, strong_rate
        )

    hot_ids = BusyIds.of(matches)
    if cutoff is None:
        history = salted_join(
            matches,
            get_latest_match_dates(matches),
            ["wrestler_id"],
            spread_by=order,
            hot=hot_ids.owners,
        )
    else:
        history = matches.withColumn("cutoff", F.lit(cutoff))
    history = with_flags(history, F.expr("match_date < cutoff"))
    snapshot = aggregate_metrics(
        history, _wrestler_metrics(recent_bouts), order, hot_ids.owners, keep=["cutoff"]
    )
    if recent_bouts > _MAX_RING_BOUTS:
        snapshot = snapshot.join(
            _aggregate_recent_form(history, recent_bouts, order), "wrestler_id"
        )

    # Opponent metrics are order-independent, so the rated rows can be aggregated without sorting.
    bouts = history.select(
        "wrestler_id", "opponent_id", "match_date", "cutoff", *order, "bout", "win"
    )
    opponent_histories = Histories(
        with_flags(matches), {"rate": form.NULLABLE_WIN_RATE}, (), hot_ids.either
    )
    rated = opponent_histories.answer(
        bouts, "opponent_id", match_date="_at_bout", cutoff="_at_cutoff"
    )
    schedule_metrics = {
        "strength_of_schedule": form.mean_rate("rate_at_cutoff"),
        **_VS_STRONG_METRICS,
    }
    schedule_stats = aggregate_metrics(
        rated.withColumn("opponent_was_strong", F.col("rate_at_bout") >= strong_rate),
        schedule_metrics,
    )
    return snapshot.join(schedule_stats, "wrestler_id")


def compute_snapshot_before_bouts(
    matches: DataFrame, planned: DataFrame, recent_bouts: int = RECENT_BOUTS
) -> DataFrame:
    """Compute :func:`wrestler_snapshot` for each distinct wrestler and non-null ``cutoff`` in the planned bouts.

    ``planned_opponent_strength`` is the mean win rate of those bouts' opponents as of the cutoff.
    """
    planned = planned.filter("cutoff IS NOT NULL")
    cutoffs = planned.select(*_CUTOFF_KEYS).distinct()
    return _compute_snapshot_at_cutoffs(
        matches, cutoffs, planned, SEQ_ORDER, recent_bouts, ELITE_RATE
    )


def compute_form_before_bouts(
    matches: DataFrame, planned: DataFrame, windows: Sequence[int] = FORM_WINDOWS
) -> DataFrame:
    """Compute recent form for each planned bout with a ``cutoff``, returning one row per window size (``last_n``)."""
    requests = planned.filter("cutoff IS NOT NULL").withColumn(
        "last_n", F.explode(F.lit(list(windows)))
    )
    return compute_recent_form_by_window(matches, requests)


def find_longest_win_streaks(matches: DataFrame) -> DataFrame:
    """Return each wrestler's longest win streak and the opponent who ended it, if any.

    Ties go to the earliest streak. Wrestlers without a win are omitted.
    """
    hot_keys = find_hot_keys(matches, "wrestler_id")
    bouts = drop_undated(with_flags(matches)).select(
        "wrestler_id", "opponent_id", "match_date", "seq", "win"
    )
    history = materialize_if_skewed(number_history(bouts, hot=hot_keys), hot_keys)
    numbered = number_rows(
        history, ["wrestler_id", "win"], ["history_no"], "kind_no", hot=hot_keys
    )
    # Gaps and islands: a streak and the bout that ends it have the same number of preceding non-wins.
    streaks = numbered.groupBy(
        "wrestler_id",
        F.expr("if(win = 1, history_no - kind_no, kind_no - 1) AS run_no"),
    ).agg(
        F.expr("sum(win) AS streak"),
        F.expr("min(match_date) AS start_date"),
        F.expr("max(if(win = 1, match_date, NULL)) AS end_date"),
        F.expr("max(if(win = 0, opponent_id, NULL)) AS ended_by"),
    )
    longest = get_top_rows(
        streaks.filter("streak > 0"),
        ["wrestler_id"],
        [F.desc("streak"), "run_no"],
        1,
        "place",
    )
    return longest.drop("run_no", "place")

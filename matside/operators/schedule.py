"""Compute point-in-time strength of schedule for many dates at once.

Every past opponent's win rate is re-evaluated on each date, so a running sum over a wrestler's own rows is not enough.
However, that rate only changes on the opponent's match days. Each wrestler-opponent pair is therefore joined to those
updates (*steps*), from the first meeting to the last requested day, and the strength is a running sum of the deltas.
Steps are shuffled as arrays with at most one element per day, and are only exploded in the task that aggregates them.

Days are counted from the Unix epoch. A result takes effect on the following day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matside.operators.skew import salted_join
from matside.operators.timeline import BusyIds, number_history

_DAY_WINDOW_SPEC = "PARTITION BY wrestler_id ORDER BY day"

# For a typical career, each step is bit-packed into one int: days since debut, cumulative bouts, cumulative wins.
_COUNT_BITS = 9
_MOST_BOUTS = 2**_COUNT_BITS - 1
_MOST_DAYS = 2 ** (31 - 2 * _COUNT_BITS) - 1

# A meeting is packed into one bigint: its day in the high bits, the number of days it stays recent in the low bits.
_MAX_DAY = 2**31 - 1

# Rates are split at this unit into coarse and fine parts, which are summed separately. Both sums have spare precision,
# so subtracting a rate later leaves no residual rounding error.
_FIXED_POINT_UNIT = f"{2.0**-26!r}D"


def _build_career_arrays(history: DataFrame) -> DataFrame:
    """Collect each opponent's match ``days`` and cumulative records, as ``packed`` if they fit, else as ``rates``."""
    running_window = f"OVER ({_DAY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
    is_packable = f"bouts <= {_MOST_BOUTS} AND last_day - debut <= {_MOST_DAYS}"
    packed = f"int((((step.day - debut) << {_COUNT_BITS} | step.bouts) << {_COUNT_BITS}) | step.wins)"
    return (
        history.groupBy("wrestler_id", F.unix_date("match_date").alias("day"))
        .agg(F.expr("sum(bout) AS bouts"), F.expr("sum(win) AS wins"))
        .filter("bouts > 0")
        .selectExpr(
            "wrestler_id",
            "day",
            f"sum(bouts) {running_window} AS bouts",
            f"sum(wins) {running_window} AS wins",
        )
        .groupBy("wrestler_id")
        .agg(
            F.expr("sort_array(collect_list(struct(day, bouts, wins))) AS steps"),
            F.expr("min(day) AS debut"),
            F.expr("max(day) AS last_day"),
            F.expr("max(bouts) AS bouts"),
        )
        .selectExpr(
            "wrestler_id AS opponent_id",
            "debut",
            "steps.day AS days",
            f"if({is_packable}, transform(steps, step -> {packed}), NULL) AS packed",
            f"if({is_packable}, NULL, transform(steps, step -> step.wins / step.bouts)) AS rates",
        )
    )


def _build_meetings_with_expiry(
    rows: DataFrame, order: Sequence[str], hot_ids: BusyIds, recent_bouts: int
) -> DataFrame:
    """Return history rows with the last date each is among the latest ``recent_bouts``, or null if it never expires."""
    bouts = rows.filter("bout = 1").select(
        "wrestler_id", "opponent_id", "match_date", *order
    )
    if not hot_ids.owners:
        career_window = Window.partitionBy("wrestler_id").orderBy(
            "match_date", *map(F.asc_nulls_last, order)
        )
        return bouts.withColumn(
            "recent_until", F.lead("match_date", recent_bouts).over(career_window)
        )
    numbered = number_history(bouts, order, hot_ids.owners)
    expiry_dates = numbered.selectExpr(
        "wrestler_id",
        f"history_no - {recent_bouts} AS history_no",
        "match_date AS recent_until",
    )
    return numbered.join(expiry_dates, ["wrestler_id", "history_no"], "left")


def _aggregate_pairs(
    meetings: DataFrame,
    requested_days: DataFrame,
    order: Sequence[str],
    hot_ids: BusyIds,
) -> DataFrame:
    """Collect each pair's ``meetings`` and the day range (``since``, ``until``) that needs the opponent's win rate.

    Rate deltas are additive, so the meetings of a hot pair can be split across salt buckets.
    """
    request_bounds = requested_days.groupBy("wrestler_id").agg(
        F.expr("min(day) - 1 AS eve"), F.expr("max(day) AS until")
    )
    recent_for = f"greatest(coalesce(unix_date(recent_until) - day, {_MAX_DAY}), 0)"
    return (
        salted_join(
            meetings,
            request_bounds,
            ["wrestler_id"],
            spread_by=order,
            hot=hot_ids.owners,
        )
        .withColumn("day", F.expr("greatest(unix_date(match_date), eve)"))
        .filter("day < until")
        .groupBy(
            "wrestler_id",
            "opponent_id",
            "until",
            hot_ids.pairs.piece(order).alias("piece"),
        )
        .agg(
            F.expr("min(day) AS since"),
            F.expr(f"collect_list(bigint(day) << 32 | {recent_for}) AS meetings"),
        )
    )


def _with_career_steps(
    pairs: DataFrame, history: DataFrame, hot_ids: BusyIds
) -> DataFrame:
    """Join each pair to the opponent's career arrays, sliced to the pair's day range."""
    # Spark underestimates the size of arrays, so hint a sort-merge join to prevent a broadcast.
    careers = _build_career_arrays(history).hint("merge")
    first_step = "greatest(size(filter(days, day -> day <= since)), 1)"
    end_step = "size(filter(days, day -> day < until)) + 1"
    slices = (
        f"slice({name}, first_step, end_step - first_step) AS {name}"
        for name in ("days", "packed", "rates")
    )
    return (
        salted_join(
            pairs,
            careers,
            ["opponent_id"],
            spread_by=["wrestler_id", "meetings"],
            hot=hot_ids.opponents,
        )
        .selectExpr("*", f"{first_step} AS first_step", f"{end_step} AS end_step")
        .selectExpr("wrestler_id", "meetings", "debut", *slices)
        .withColumn("days", F.expr("if(packed IS NULL, days, NULL)"))
    )


def _step_day(step: str) -> str:
    return f"coalesce(debut + (get(packed, {step}) >> {2 * _COUNT_BITS}), get(days, {step}))"


def _step_rate(step: str) -> str:
    packed = f"get(packed, {step})"
    return f"coalesce(({packed} & {_MOST_BOUTS}) / (({packed} >> {_COUNT_BITS}) & {_MOST_BOUTS}), get(rates, {step}))"


def _explode_rate_changes(pairs: DataFrame) -> DataFrame:
    """Emit one row per meeting for each change in the opponent's win rate from ``old`` to ``new`` (null if unrated).

    An extra row, flagged ``expires``, retracts the rate when the meeting stops being recent. A requested day is encoded
    as a meeting without an opponent and contributes no delta.
    """
    last_step = "greatest(coalesce(array_size(packed), array_size(rates), 0) - 1, 0)"
    is_last_recent = f"day < recent_until AND recent_for < {_MAX_DAY} AND coalesce(next_day >= recent_until, true)"
    return (
        pairs.selectExpr("*", "explode_outer(meetings) AS meeting")
        .selectExpr(
            "*", "int(meeting >> 32) AS met", f"meeting & {_MAX_DAY} AS recent_for"
        )
        .selectExpr(
            "*",
            "met + recent_for AS recent_until",
            f"explode_outer(sequence(0, {last_step})) AS step",
        )
        .selectExpr(
            "*",
            f"greatest({_step_day('step')}, met) AS day",
            f"{_step_day('step + 1')} AS next_day",
        )
        .filter("coalesce(next_day > met, true)")
        .selectExpr(
            "*",
            f"explode_outer(if({is_last_recent}, array(false, true), array(false))) AS expires",
        )
        .selectExpr(
            "wrestler_id",
            "if(expires, int(recent_until), day) AS day",
            "debut IS NULL AS asked",
            "NOT expires AS overall",
            "day < recent_until AS recent",
            f"if(expires, NULL, {_step_rate('step')}) AS new",
            f"CASE WHEN expires THEN {_step_rate('step')} WHEN day > met THEN {_step_rate('step - 1')} END AS old",
        )
    )


def compute_daily_schedule_strength(
    rows: DataFrame,
    history: DataFrame,
    order: Sequence[str],
    hot_ids: BusyIds,
    recent_bouts: int,
) -> DataFrame:
    """Compute ``overall_strength`` and ``recent_strength`` before each day on which a wrestler has a ``wanted`` row.

    These are the mean opponent win rates over the full history and over its last ``recent_bouts`` rows.
    Opponents count once per meeting, and those without history are excluded; the value is null if none remain.
    ``rows`` holds the wrestlers' flagged rows, and ``history`` those of their opponents. The plan for hot wrestler IDs
    shuffles more, so pass their rows in a separate call.
    """
    requested_days = rows.filter("wanted AND match_date IS NOT NULL").selectExpr(
        "wrestler_id", "unix_date(match_date) AS day"
    )
    pairs = _with_career_steps(
        _aggregate_pairs(
            _build_meetings_with_expiry(rows, order, hot_ids, recent_bouts),
            requested_days,
            order,
            hot_ids,
        ),
        history,
        hot_ids,
    )
    requests = requested_days.groupBy("wrestler_id").agg(
        F.expr("collect_set(bigint(day) << 32) AS meetings")
    )
    combined = pairs.unionByName(requests, allowMissingColumns=True)
    rate_changes = _explode_rate_changes(
        combined if hot_ids.owners else combined.repartition("wrestler_id")
    )

    coarse = f"rint({{0}} / {_FIXED_POINT_UNIT}) * {_FIXED_POINT_UNIT}"
    components = {
        "rows": "nvl2({0}, 1, 0)",
        "coarse": f"coalesce({coarse}, 0D)",
        "fine": f"coalesce({{0}} - {coarse}, 0D)",
    }
    scopes = ("overall", "recent")
    delta_sums = {
        f"{scope}_{component}": f"sum(if({scope}, {template.format('new')} - {template.format('old')}, 0))"
        for scope in scopes
        for component, template in components.items()
    }
    prior_days_window = (
        f"OVER ({_DAY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    means = (
        f"try_divide({scope}_coarse + {scope}_fine, {scope}_rows) AS {scope}_strength"
        for scope in scopes
    )
    return (
        rate_changes.groupBy("wrestler_id", "day")
        .agg(
            F.expr("bool_or(asked) AS asked"),
            *(F.expr(sql).alias(name) for name, sql in delta_sums.items()),
        )
        .selectExpr(
            "wrestler_id",
            "day",
            "asked",
            *(f"sum({name}) {prior_days_window} AS {name}" for name in delta_sums),
        )
        .filter("asked")
        .selectExpr("wrestler_id", "date_from_unix_date(day) AS match_date", *means)
    )

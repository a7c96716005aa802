"""Form metrics, defined as SQL formulas over mergeable aggregates.

A history is a wrestler's ordered match rows. Each row has a 1-based row number in ``history_no``, a 1 in
``bout`` and 0/1 flags in ``win``, ``loss`` and ``bonus``. With the row number, even order-dependent metrics
(streaks, the last N bouts, recency weights) reduce to sums and maxima. These merge in any order: map-side
before a shuffle, per day, or as running aggregates. A history therefore never has to be collected into a
list, and the same definition works for a single cutoff and for every match date.

A row with 0 in all five columns does not affect any aggregate, which is how rows are excluded from a history.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from matside.functions.results import NEUTRAL_RATE

# Coefficients, lowest power first, of a polynomial that approximates exp(x) on [0, 1] to 13 decimal places.
_EXP_COEFFICIENTS = (
    np.polynomial.Chebyshev.interpolate(np.exp, 10, domain=[0, 1])
    .convert(kind=np.polynomial.Polynomial)
    .coef
)


class Aggregate(NamedTuple):
    """A per-row SQL expression and the aggregate function that merges both row values and partial aggregates."""

    merge: str
    value: str

    @property
    def sql(self) -> str:
        """The SQL expression that aggregates the per-row values."""
        return f"{self.merge}({self.value})"


class Metric(NamedTuple):
    """A SQL formula over named aggregates. For an empty history, each aggregate is either null or 0.

    ``reads`` lists additional input columns that the aggregates need. ``within`` lists additional columns
    to partition the history by, such as the season.
    """

    formula: str
    totals: Mapping[str, Aggregate]
    reads: tuple[str, ...] = ()
    within: tuple[str, ...] = ()

    def per(self, *columns: str) -> "Metric":
        """Return a copy of this metric with the history partitioned by the given columns."""
        return self._replace(within=columns)


Metrics = Mapping[str, Metric]


def collect_aggregates(metrics: Metrics) -> dict[str, Aggregate]:
    """Return the aggregates that the metrics require, deduplicated by name."""
    return {
        name: aggregate
        for metric in metrics.values()
        for name, aggregate in metric.totals.items()
    }


def to_sql_expressions(metrics: Metrics) -> list[str]:
    """Render the metrics as aliased SQL expressions."""
    return [f"{metric.formula} AS {name}" for name, metric in metrics.items()]


def _safe_divide_sql(
    numerator: str, denominator: str, default: float = NEUTRAL_RATE
) -> str:
    return f"if({denominator} > 0, ({numerator}) / {denominator}, {default}D)"


_BOUTS = {"_bouts": Aggregate("sum", "bout")}
_RECORD = _BOUTS | {"_wins": Aggregate("sum", "win")}
_BONUSES = {"_bonuses": Aggregate("sum", "bonus")}
_LAST_DATE = {"_last_date": Aggregate("max", "if(bout = 1, match_date, NULL)")}

MATCHES = Metric("coalesce(_bouts, 0)", _BOUTS)
WINS = Metric("coalesce(_wins, 0)", _RECORD)
BONUSES = Metric("coalesce(_bonuses, 0)", _BONUSES)

# The denominator includes all bouts, so result codes such as NC lower the rate.
WIN_RATE = Metric(_safe_divide_sql("_wins", "_bouts"), _RECORD)

# Like WIN_RATE, but null for an empty history. Used to rate opponents.
NULLABLE_WIN_RATE = Metric("if(_bouts > 0, _wins / _bouts, NULL)", _RECORD)

# The fraction of bouts that ended with bonus points, won or lost.
BONUS_RATE = Metric(_safe_divide_sql("_bonuses", "_bouts", 0.0), _BOUTS | _BONUSES)

# Streak length is the number of rows since the last row that broke the streak.
WIN_STREAK = Metric(
    "coalesce(_bouts - _last_non_win, 0)",
    _BOUTS | {"_last_non_win": Aggregate("max", "if(win = 0, history_no, 0)")},
)
LOSS_STREAK = Metric(
    "coalesce(_bouts - _last_non_loss, 0)",
    _BOUTS | {"_last_non_loss": Aggregate("max", "if(loss = 0, history_no, 0)")},
)

# 1 if the latest row is a win, otherwise 0.
LAST_RESULT = Metric(
    f"if(_last_row > 0, _last_row & 1, {NEUTRAL_RATE}D)",
    {"_last_row": Aggregate("max", "history_no << 1 | win")},
)

LAST_MATCH_DATE = Metric("_last_date", _LAST_DATE)
REST_DAYS = Metric("datediff(match_date, _last_date)", _LAST_DATE)


def win_rate_where(flag: str) -> Metric:
    """Build a win rate metric over rows where the ``flag`` column is true; 0.5 if there are none."""
    bouts, wins = f"_{flag}_bouts", f"_{flag}_wins"
    aggregates = {
        bouts: Aggregate("sum", f"if({flag}, bout, 0)"),
        wins: Aggregate("sum", f"if({flag}, win, 0)"),
    }
    return Metric(_safe_divide_sql(wins, bouts), aggregates, (flag,))


def match_count_where(flag: str) -> Metric:
    """Build a metric that counts the rows in the denominator of :func:`win_rate_where`."""
    return win_rate_where(flag)._replace(formula=f"coalesce(_{flag}_bouts, 0)")


def mean_rate(column: str) -> Metric:
    """Build a metric that averages the non-null values of a rate column; 0.5 if there are none."""
    sum_col = f"_{column}_sum"
    count_col = f"_{column}_rows"
    aggregates = {
        sum_col: Aggregate("sum", f"bout * {column}"),
        count_col: Aggregate("sum", f"if({column} IS NULL, 0, bout)"),
    }
    return Metric(_safe_divide_sql(sum_col, count_col), aggregates, (column,))


def win_rate_weighted_by(column: str) -> Metric:
    """Build a win rate metric weighted by ``column``; 0.5 for an empty history, null if the weights sum to zero."""
    aggregates = _BOUTS | {
        "_weight": Aggregate("sum", f"bout * {column}"),
        "_won_weight": Aggregate("sum", f"win * {column}"),
    }
    return Metric(
        f"if(_bouts > 0, try_divide(_won_weight, _weight), {NEUTRAL_RATE}D)",
        aggregates,
        (column,),
    )


class RollingMetrics:
    """Metrics over the last ``n`` rows, computed from a ring buffer of max aggregates.

    Row ``i`` maps to slot ``i mod n``, and each slot keeps its highest-numbered row. Any ``n`` consecutive
    rows map to distinct slots, so the buffer holds exactly the last ``n`` rows. Each slot packs the row
    number into the high bits and the win and bonus flags into the two low bits.
    """

    def __init__(self, n: int):
        if n < 1:
            raise ValueError("the number of recent bouts must be at least 1")
        packed = "history_no << 2 | win << 1 | bonus"
        slots = {
            f"_slot_{i}_of_{n}": Aggregate(
                "max", f"if(pmod(history_no, {n}) = {i}, {packed}, 0)"
            )
            for i in range(n)
        }
        wins, bonuses = (
            " + ".join(f"({slot} & {mask})" for slot in slots) for mask in (2, 1)
        )
        count = f"least(coalesce(_bouts, 0), {n})"
        self.count = Metric(count, _BOUTS)
        self.wins = Metric(f"coalesce(({wins}) >> 1, 0)", slots)
        self.win_rate = Metric(
            _safe_divide_sql(f"({wins}) >> 1", count), _BOUTS | slots
        )
        self.bonus_rate = Metric(_safe_divide_sql(bonuses, count, 0.0), _BOUTS | slots)


def _recency_weighted_win_rate() -> Metric:
    """Build a win rate metric in which row ``p`` (0-based) of ``n`` has weight ``exp(p / (n - 1))``.

    Every new row changes all the weights, so the weighted sum cannot be updated incrementally. Approximating
    ``exp`` with a polynomial separates ``p`` from ``n``, leaving power sums of ``p`` that can. All terms
    are positive, so there is no numerical cancellation. The total weight is a geometric series.
    """
    moments, polynomial = {}, "0"
    for power in reversed(range(1, len(_EXP_COEFFICIENTS))):
        moments[f"_moment_{power}"] = Aggregate(
            "sum", f"if(win = 1, pow(history_no - 1D, {power}), 0)"
        )
        polynomial = f"({_EXP_COEFFICIENTS[power]:.17e}D * _moment_{power} + {polynomial}) * pow(_bouts - 1D, -1)"
    weighted_wins = f"({_EXP_COEFFICIENTS[0]:.17e}D * _wins + {polynomial})"
    total_weight = "(expm1(_bouts / (_bouts - 1D)) / expm1(1 / (_bouts - 1D)))"
    formula = f"if(_wins > 0 AND _wins < _bouts, {weighted_wins} / {total_weight}, {WIN_RATE.formula})"
    return Metric(formula, _RECORD | moments)


WEIGHTED_WIN_RATE = _recency_weighted_win_rate()

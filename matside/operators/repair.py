"""Fill missing values in a scraped row from its mirror row, the opponent's record of the same bout."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.functions.results import LOSS, WIN
from matside.functions.text import has_text
from matside.operators.prepare import (
    drop_undated,
    dedup_matches,
    match_date,
    project_matches,
)
from matside.operators.skew import salted_join

# Repairable columns in alphabetical order, mapped to the SQL expression that derives each from the mirror row.
_MIRROR_EXPRESSIONS = {
    "event": "event",
    "opponent": "wrestler",
    "opponent_school": "wrestler_school",
    "result": f"CASE result WHEN '{WIN}' THEN '{LOSS}' WHEN '{LOSS}' THEN '{WIN}' END",
    "result_type": "result_type",
    "score": "score",
    "weight_class": "weight_class",
    "wrestler": "opponent",
}

_MIRROR_JOIN_KEYS = ["match_date", "wrestler_id", "opponent_id"]


def _find_repair_candidates(raw: DataFrame) -> DataFrame:
    """Return the mirror row's values as an ``offer`` struct, keyed by ``_MIRROR_JOIN_KEYS``.

    A bout is included only if each wrestler has exactly one distinct row against the other on that date.
    """
    mirror_values = F.struct(
        *(
            F.expr(expression).alias(name)
            for name, expression in _MIRROR_EXPRESSIONS.items()
        )
    )
    has_lower_id = F.col("wrestler_id") < F.col("opponent_id")
    return (
        drop_undated(project_matches(dedup_matches(raw)))
        .selectExpr(
            "*",
            "least(wrestler_id, opponent_id) AS low",
            "greatest(wrestler_id, opponent_id) AS high",
        )
        .groupBy("match_date", "low", "high")
        .agg(
            ((F.count_if(has_lower_id) == 1) & (F.count_if(~has_lower_id) == 1)).alias(
                "is_clear"
            ),
            F.max(F.when(has_lower_id, mirror_values)).alias("from_low"),
            F.max(F.when(~has_lower_id, mirror_values)).alias("from_high"),
        )
        .filter("is_clear")
        .selectExpr("match_date", "stack(2, low, high, from_high, high, low, from_low)")
        .toDF(*_MIRROR_JOIN_KEYS, "offer")
    )


def repair_from_mirror_rows(raw: DataFrame) -> DataFrame:
    """Return all scraped rows, filling nulls and empty strings from their mirror rows.

    ``filled`` lists the repaired columns. Same-day rematches are ambiguous and are skipped. Existing values are never
    overwritten, even when the two sides disagree.
    """
    has_blank = reduce(or_, (~has_text(F.col(name)) for name in _MIRROR_EXPRESSIONS))
    incomplete = raw.filter(has_blank).withColumn("match_date", match_date())
    fill_conditions = {
        name: ~has_text(F.col(name)) & has_text(F.col("offer")[name])
        for name in _MIRROR_EXPRESSIONS
    }
    values = {
        name: F.when(condition, F.col("offer")[name]).otherwise(F.col(name))
        for name, condition in fill_conditions.items()
    }
    filled_columns = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in fill_conditions.items())
        )
    )
    joined = salted_join(
        incomplete,
        _find_repair_candidates(raw),
        _MIRROR_JOIN_KEYS,
        "left",
        spread_by=["seq"],
    )
    repaired = joined.withColumns(values | {"filled": filled_columns}).select(
        *raw.columns, "filled"
    )
    return repaired.unionByName(raw.filter(~has_blank).withColumn("filled", F.array()))

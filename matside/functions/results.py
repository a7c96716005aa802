"""Result codes and predicates for match rows. Every predicate is null-safe and returns true or false."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matside.functions.text import has_text
from matside.schemas import MATCH_SCHEMA, SCRAPED_COLUMNS

# Result codes, and the result types that earn bonus points: fall, technical fall and major decision.
WIN, LOSS = "W", "L"
FALL, TECH_FALL, MAJOR = BONUS_TYPES = ("FALL", "TF5", "MD")

# Default win rate when there is no data, and the thresholds for strong and elite opponents.
NEUTRAL_RATE = 0.5
STRONG_RATE = 0.4
ELITE_RATE = 0.8


def is_win() -> Column:
    """Return true if the row's wrestler won."""
    return F.col("result").eqNullSafe(WIN)


def is_loss() -> Column:
    """Return true if the row's wrestler lost. Codes such as ``NC`` are neither a win nor a loss."""
    return F.col("result").eqNullSafe(LOSS)


def is_decided() -> Column:
    """Return true if the bout has a winner."""
    return is_win() | is_loss()


def has_result_type(result_type: str) -> Column:
    """Return true if the bout has the given result type, regardless of the winner."""
    return F.col("result_type").eqNullSafe(result_type)


def is_bonus() -> Column:
    """Return true if the bout ended with bonus points, regardless of the winner."""
    return F.col("result_type").isNotNull() & F.col("result_type").isin(*BONUS_TYPES)


def is_complete(columns: Iterable[str] = SCRAPED_COLUMNS) -> Column:
    """Return true if none of the given match columns is null or empty."""
    conditions = (
        (
            has_text(F.col(name))
            if MATCH_SCHEMA[name].dataType == StringType()
            else F.col(name).isNotNull()
        )
        for name in columns
    )
    return reduce(and_, conditions)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = NEUTRAL_RATE
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))

"""Seeded single-elimination brackets and each entrant's exact probability of advancing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matside.models.dual_meets import WEIGHT_CLASSES
from matside.operators.skew import get_top_rows

# Five rounds give a 32-entrant bracket.
ROUNDS = 5

_BRACKET_KEY = ["season", "weight_class"]


def get_primary_weight_classes(raw: DataFrame) -> DataFrame:
    """Return the most frequent standard weight class per wrestler and season. Ties go to the lighter class."""
    standard_weight_rows = raw.filter(F.col("weight_class").isin(*WEIGHT_CLASSES))
    return standard_weight_rows.groupBy("wrestler_id", "season").agg(
        F.mode("weight_class", deterministic=True).alias("weight_class")
    )


def seed_brackets(
    weight_classes: DataFrame, ratings: DataFrame, rounds: int = ROUNDS
) -> DataFrame:
    """Select the top-rated wrestlers per season and weight class, and assign a 1-based ``seed``.

    Ratings are rounded to six decimals so floating-point error does not affect the order. Ties go to the lowest id.
    """
    entrants = weight_classes.join(
        ratings.select("wrestler_id", "season", "rating"), ["wrestler_id", "season"]
    )
    return get_top_rows(
        entrants,
        _BRACKET_KEY,
        [F.round("rating", 6).desc(), "wrestler_id"],
        2**rounds,
        "seed",
    )


def compute_advance_probabilities(seeded: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Compute each entrant's ``advance_probability`` of winning every round up to and including ``round_no``.

    Each round pairs the first slot with the last, the second with the second-to-last, and so on. The winner takes the
    lower slot, and an empty slot is a bye. Bouts are independent and use the Elo expected score with fixed ratings.
    """
    # Builds SQL for the 0-based slot that a seed occupies when n slots remain.
    slot_sql = "least({0} % (2 * n), 2 * n - 1 - {0} % (2 * n))".format
    loss_probability_sql = f"""if({slot_sql("own")} + {slot_sql("other")} = n - 1,
        present / (1 + pow(10, (entrants[own].rating - entrants[other].rating) / 400)), 0)"""
    next_round_sql = f"""transform(element_at(so_far, -1), (alive, own) -> alive * (1 - aggregate(
        transform(element_at(so_far, -1), (present, other) -> {loss_probability_sql}), 0D, (a, b) -> a + b)))"""
    slot_counts = ", ".join(str(2**rounds_left) for rounds_left in range(rounds, 0, -1))
    probabilities_sql = f"""aggregate(array({slot_counts}), array(array_repeat(1D, size(entrants))),
        (so_far, n) -> array_append(so_far, {next_round_sql}))"""
    return (
        seeded.groupBy(*_BRACKET_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(seed, wrestler_id, rating))) AS entrants"
            )
        )
        .selectExpr("*", f"posexplode({probabilities_sql}) AS (round_no, chances)")
        .filter("round_no > 0")
        .selectExpr(*_BRACKET_KEY, "round_no", "chances", "inline(entrants)")
        .selectExpr(
            *_BRACKET_KEY,
            "seed",
            "round_no",
            "wrestler_id",
            "rating",
            "chances[seed - 1] AS advance_probability",
        )
    )

"""Test advancement probabilities against a brute-force enumeration of all bracket outcomes."""

import random
from collections import Counter
from itertools import product
from math import prod

from matside.models.brackets import (
    compute_advance_probabilities,
    get_primary_weight_classes,
    seed_brackets,
)
from tests.compare import assert_same_rows
from tests.samples import make_input_df, make_match, with_seq


def brute_force_advancement_probabilities(ratings, rounds):
    """Yield (zero-based seed, round, probability), summing over all scenarios in which the seed advances."""

    def get_bout_outcomes(seed, opponent):
        if opponent is None:
            return [(seed, 1.0)]
        win_prob = 1 / (1 + 10 ** ((ratings[opponent] - ratings[seed]) / 400))
        return [(seed, win_prob), (opponent, 1 - win_prob)]

    scenarios = {
        tuple(seed if seed < len(ratings) else None for seed in range(2**rounds)): 1.0
    }
    for round_no in range(1, rounds + 1):
        scenarios, previous_scenarios = Counter(), scenarios
        for slots, prob in previous_scenarios.items():
            for results in product(
                *map(get_bout_outcomes, slots[: len(slots) // 2], reversed(slots))
            ):
                scenarios[tuple(winner for winner, _ in results)] += prob * prod(
                    win_prob for _, win_prob in results
                )
        for seed in range(len(ratings)):
            yield seed, round_no, sum(
                prob for slots, prob in scenarios.items() if seed in slots
            )


def test_advancement_probabilities_with_and_without_byes(spark):
    rng = random.Random(1)
    for rounds, sizes in ((5, (1, 2, 11, 19)), (3, (8, 12))):
        ratings = {
            size: sorted((rng.gauss(1500, 200) for _ in range(size)), reverse=True)
            for size in sizes
        }
        rows = [
            (size, "157", 100 - seed, rating)
            for size in sizes
            for seed, rating in enumerate(ratings[size])
        ]
        entrants_df = spark.createDataFrame(
            rows, "season int, weight_class string, wrestler_id long, rating double"
        )
        expected = [
            {
                "season": size,
                "weight_class": "157",
                "seed": seed + 1,
                "round_no": round_no,
                "wrestler_id": 100 - seed,
            }
            | {"rating": ratings[size][seed], "advance_probability": prob}
            for size in sizes
            for seed, round_no, prob in brute_force_advancement_probabilities(
                ratings[size][: 2**rounds], rounds
            )
        ]
        assert_same_rows(
            compute_advance_probabilities(
                seed_brackets(entrants_df.drop("rating"), entrants_df, rounds), rounds
            ),
            expected,
        )


def test_breaks_ties_by_lighter_weight_class_and_lowest_id(spark):
    classes = {
        1: ["165", "157"],
        2: ["HWT", "HWT", "149", "157", "157"],
        3: ["157 ", None],
        4: ["157"],
    }
    rows = [
        make_match(wrestler_id=wrestler_id, weight_class=weight, date_text=None)
        for wrestler_id, weights in classes.items()
        for weight in weights
    ]
    ratings = [
        (1, 2024, 1500.0),
        (2, 2024, 1500.0000001),
        (3, 2024, 1600.0),
        (4, 2023, 1600.0),
    ]
    ratings = spark.createDataFrame(
        ratings, "wrestler_id long, season int, rating double"
    )
    seeded_df = seed_brackets(
        get_primary_weight_classes(make_input_df(spark, "raw_matches", with_seq(rows))),
        ratings,
    )
    assert sorted(
        seeded_df.select("weight_class", "seed", "wrestler_id").collect()
    ) == [("157", 1, 1), ("157", 2, 2)]

"""Test name resolution against brute-force pairwise edit distances, using synthetic names."""

import random
from functools import cache

from matside.operators.names import normalize_names, resolve_wrestler_names
from tests.compare import assert_same_rows, get_executed_plan, written_plans
from tests.samples import make_input_df, make_match, with_seq


@cache
def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_normalization_ignores_token_order_case_and_accents(spark):
    expected = {
        "Ash, Ánn": "ann ash",
        "ann ASH": "ann ash",
        "O'Neil_3 Łuk²": "3 neil o łuk",
        " - ": "",
    }
    expected["İz ΟΔΟΣ"] = "iz οδος"
    names_df = make_input_df(
        spark, "pairings", [{"wrestler": name} for name in [*expected, *expected, None]]
    )
    assert sorted(
        normalize_names(names_df.selectExpr("wrestler AS name")).collect()
    ) == sorted(expected.items())


def test_udf_receives_only_distinct_non_ascii_names(spark, data_dir):
    names_df = spark.read.parquet(f"{data_dir}/pairings.parquet").selectExpr(
        "wrestler AS name"
    )
    native_plan, udf_plan = get_executed_plan(normalize_names(names_df)).split(
        "ArrowEvalPython"
    )
    assert (
        "FileScan" in native_plan
        and "HashAggregate" in udf_plan
        and "NOT (length(" in udf_plan
    )


def test_returns_all_candidates_within_two_edits(spark, hot_keys):
    rng = random.Random(1)
    base_names = [
        "".join(rng.choices("abc中", k=length))
        for length in (1, 3, 8, 15, 16, 17, 18, 40)
    ]

    def make_name_variant():
        name = rng.choice(base_names)
        for _ in range(rng.randrange(3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", "x"])
                + name[position + rng.randrange(2) :]
            )
        return name

    known_names = [(i % 90, make_name_variant()) for i in range(120)] + [
        (i, "namesake") for i in range(100, 120)
    ]
    input_names = (
        [make_name_variant() for _ in range(100)]
        + ["namesakes"] * 20
        + [None, "", "nobodyatall"]
    )
    pairs = zip(known_names[::2], known_names[1::2])
    rows = [
        make_match(wrestler_id=a, wrestler=name_a, opponent_id=b, opponent=name_b)
        for (a, name_a), (b, name_b) in pairs
    ]
    expected = []
    for pairing_id, name in enumerate(input_names):
        distances = [
            (edit_distance(name, known_name), candidate_id)
            for candidate_id, known_name in known_names
            if name and known_name
        ]
        candidates = {
            candidate_id: distance
            for distance, candidate_id in sorted(distances, reverse=True)
            if distance <= 2
        }
        for candidate_id, distance in candidates.items() or [(None, None)]:
            is_resolved = (
                candidate_id is not None
                and sum(
                    other_distance <= distance for other_distance in candidates.values()
                )
                == 1
            )
            expected.append(
                {
                    "pairing_id": pairing_id,
                    "candidate_id": candidate_id,
                    "distance": distance,
                    "is_resolved": is_resolved,
                }
            )
    pairings_df = make_input_df(
        spark,
        "pairings",
        [{"pairing_id": i, "wrestler": name} for i, name in enumerate(input_names)],
    )
    assert_same_rows(
        resolve_wrestler_names(
            pairings_df, make_input_df(spark, "raw_matches", with_seq(rows))
        ),
        expected,
    )


def test_names_and_variants_are_never_broadcast(spark):
    raw_df = make_input_df(
        spark,
        "raw_matches",
        with_seq([make_match(wrestler_id=7, wrestler="Annika Ashworth")]),
    )
    pairings_df = make_input_df(
        spark, "pairings", [{"pairing_id": 1, "wrestler": "Ashwort, Anika"}]
    )
    with written_plans() as plans:
        resolved_df = resolve_wrestler_names(pairings_df, raw_df)
    assert_same_rows(
        resolved_df,
        [{"pairing_id": 1, "candidate_id": 7, "distance": 2, "is_resolved": True}],
    )
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_executed_plan(resolved_df)]
    )

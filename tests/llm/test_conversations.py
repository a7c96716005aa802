"""Test conversation repair against an exhaustive edit search. All chat turns here are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from matside.llm.conversations import repair_conversations, compute_transcript_digests
from matside.llm.edit_search import EditSearch, parse_steps
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

SPEAKERS = ("user", "assistant")
ROLES = [*SPEAKERS, *SPEAKERS, "system", "tool", "User", "agent", "", None]
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    " ",
    "Yes.",
    "Yes. \n",
    "Really?",
    "Wait!",
    "and then",
    "So. And",
]

EDGE_CASE_ROWS = [
    (None, 1, "assistant", "A reply that has lost its conversation."),
    (None, None, None, None),
    (-1, None, "user", "No turn."),
    (-1, None, "assistant", "Nor here."),
    (-2, 5, "system", "Only a system message."),
    (-3, 0, "user", "Stored twice."),
    (-3, 0, "user", "Stored twice."),
    (-3, 9, "assistant", "é中🤼 " * 200_000 + "?" + " " * 200_000),
    (-4, -7, "user", ""),
]


def find_min_cost_repair(messages):
    """Try every edit at every position. Keep the best candidate per final role, since no other can be optimal."""

    def apply_edit(candidate, edit, cost, *new_messages):
        return candidate[0] + cost, candidate[1] + edit, (*candidate[2], *new_messages)

    def encode_roles(candidate):
        return "".join(role[:1] or "?" for role, _ in candidate[2])

    def add_insertions(candidates):
        for _ in range(2):
            candidates = [
                *candidates,
                *(
                    apply_edit(base, "I", 3, (role, ""))
                    for base in candidates
                    for role in SPEAKERS
                ),
            ]
        return candidates

    candidates = [(0, "", ())]
    for role, text, fault in messages:
        expanded, truncation_cost = [], 3 * (fault == "truncated")
        for candidate in add_insertions(candidates):
            expanded.append(apply_edit(candidate, "D", 4))
            if fault in (None, "truncated"):
                expanded.append(
                    apply_edit(candidate, "K", truncation_cost, (role, text))
                )
                expanded += [
                    apply_edit(candidate, "R", 3 + truncation_cost, (speaker, text))
                    for speaker in SPEAKERS
                ]
        viable = [
            candidate
            for candidate in expanded
            if re.fullmatch("s?(ua)*u?", encode_roles(candidate))
        ]
        candidates = list(
            {
                encode_roles(candidate)[-1:]: candidate
                for candidate in sorted(viable, reverse=True)
            }.values()
        )
    return min(
        candidate
        for candidate in add_insertions(candidates)
        if re.fullmatch("(s?(ua)+)?", encode_roles(candidate))
    )


def expected_repairs(rows):
    """Return the expected report row and repaired messages for each conversation."""
    rows_by_conv_id, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        rows_by_conv_id[conv_id].append(
            (turn is not None, turn, role or "", text or "")
        )
    for conv_id, conv_rows in rows_by_conv_id.items():
        messages, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            checks = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            messages.append(
                (
                    role,
                    text,
                    next((fault for fault, failed in checks.items() if failed), None),
                )
            )
            seen.add((role, text))
        turns, fault_counts = {
            turn for has_turn, turn, *_ in conv_rows if has_turn
        }, Counter(fault for *_, fault in messages)
        cost, edit_script, repaired = find_min_cost_repair(messages)
        report = {
            "conv_id": conv_id,
            "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{
                fault: fault_counts[fault]
                for fault in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            "cost": cost,
            "audit": edit_script,
        }
        results[conv_id] = report, list(repaired)
    return results


def hash_messages(messages):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in messages).encode()
    ).hexdigest()


def random_rows(rng, conv_id, length):
    def generate_text():
        return (
            rng.choice(TEXTS)
            if rng.random() < 0.4
            else f"Point {rng.random()}{rng.choice('.?! ')}"
        )

    turns = [None, *range(length + 2)]
    return [
        (conv_id, rng.choice(turns), rng.choice(ROLES), generate_text())
        for _ in range(length)
    ]


def make_chat_log_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)


def assert_repaired(result, rows):
    expected = expected_repairs(rows)
    messages = defaultdict(list)
    assert_same_rows(result.report, [report for report, _ in expected.values()])
    for row in sorted(result.messages.collect(), key=lambda row: row.position):
        messages[row.conv_id].append((row.role, row.text))
    assert messages == {
        conv_id: repaired for conv_id, (_, repaired) in expected.items() if repaired
    }
    digests = dict(compute_transcript_digests(result.messages).collect())
    assert digests == {
        conv_id: hash_messages(repaired) for conv_id, repaired in messages.items()
    }


def test_edit_search_matches_brute_force_for_all_short_conversations():
    for symbols in (
        symbols
        for length in range(4)
        for symbols in product("suaoSUAOx", repeat=length)
    ):
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        actual = EditSearch(parse_steps(" ".join(symbols))).cheapest()
        expected = find_min_cost_repair(
            [(symbol.lower(), "", fault) for symbol, fault in zip(symbols, faults)]
        )
        assert (actual.cost, re.sub("[ua]", "", actual.script)) == expected[:2]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 3, "user", "Anyone there?"),
        (1, 4, "assistant", "Yes, I"),
    ]
    result = repair_conversations(make_chat_log_df(spark, rows))
    assert result.report.collect() == [(1, 1, 0, 1, 1, 2, 4 + 3 + 3, "KKDIKK")]
    assert sorted(result.messages.drop("conv_id").collect()) == [
        (0, "K", 0, "system", "Be brief."),
        (1, "K", 1, "user", "Hello?"),
        (2, "I", None, "assistant", ""),
        (3, "K", 3, "user", "Anyone there?"),
        (4, "K", 4, "assistant", "Yes, I"),
    ]


def test_repairs_random_and_edge_case_conversations(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        row
        for conv_id in range(300)
        for row in random_rows(rng, conv_id, 1 + conv_id % 9)
    ]
    rows += [*random_rows(rng, 300, 64), *random_rows(rng, 301, 150)]
    conflicting_columns = {
        name: F.lit(name)
        for name in ("step", "fault", "script", "parts", "origin", "digest", "cost")
    }
    assert_repaired(
        repair_conversations(
            with_conflicting_columns(make_chat_log_df(spark, rows)).withColumns(
                conflicting_columns
            )
        ),
        rows,
    )


def test_repairs_hot_key_conversation_in_nested_chunks(
    spark, hot_keys, stored_row_counts
):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in range(60)
        for row in random_rows(rng, conv_id, 1 + conv_id % 12)
    ]
    rows += [*random_rows(rng, None, 300), *[(None, 7, "user", "Again.")] * 200]
    assert_repaired(
        repair_conversations(make_chat_log_df(spark, rows), messages_per_piece=5), rows
    )
    # Both hot keys (the conversation and its duplicated message) were sorted using range partitioning.
    assert stored_row_counts[:2] == [500, 200]


def test_handles_empty_log_and_rejects_invalid_chunk_size(spark):
    result = repair_conversations(make_chat_log_df(spark, []))
    assert (
        result.report.collect()
        == result.messages.collect()
        == compute_transcript_digests(result.messages).collect()
        == []
    )
    with pytest.raises(ValueError):
        repair_conversations(make_chat_log_df(spark, []), messages_per_piece=1)

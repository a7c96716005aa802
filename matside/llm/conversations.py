"""Detect faults in chat logs and repair their structure with minimum-cost edits.

A log has one message per row: ``conv_id``, an integer ``turn``, ``role`` and ``text``. A conversation's messages are
ordered by turn, nulls first, and then by role and text. A message has at most one fault, the first that applies:

* *blank*: it contains only spaces, tabs and ASCII line breaks;
* *duplicate*: an earlier message in the conversation has the same role and text;
* *truncated*: its last non-whitespace character is not one of ``.!?``.

Blank and duplicate messages must be deleted (D). Others may also be kept (K) or assigned a new role (R), and an empty
message may be inserted (I) anywhere; see :mod:`matside.llm.edit_search` for the costs. The *audit* lists the edits by
these codes.

Messages are only collected in bounded *chunks* (the ``piece`` column). Most conversations fit in one chunk and need one
search. For longer ones, the transitions between every pair of states are computed for each chunk in parallel, and a
search over these transitions selects one per chunk. That search is chunked recursively, so no task holds an entire long
conversation.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matside.llm import edit_search
from matside.llm.corpus import Store, workspace
from matside.llm.edit_search import (
    DISCARDED,
    OTHER_ROLE,
    EditSearch,
    Step,
    crossings,
    parse_steps,
)
from matside.operators.skew import find_hot_keys, number_rows

MESSAGES_PER_CHUNK = 64

# Bounds the recursion depth, since the search recurses once per step in a chunk.
_MAX_CHUNK_SIZE = 512
_DIGESTS_PER_BATCH = 10_000
_WHITESPACE = " \t\n\x0b\x0c\r"
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "source": pa.int32(),
            "script": pa.string(),
            "cost": pa.int64(),
            "target": pa.int32(),
        }
    )
)


class RepairResult(NamedTuple):
    """The repaired log and a report with one row per conversation; see :func:`repair_conversations`."""

    messages: DataFrame
    report: DataFrame


def _diagnose_messages(log: DataFrame) -> DataFrame:
    """Annotate each message with its zero-based ``position``, ``fault``, role ``initial`` and search ``step``."""
    filled_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    # Identical rows are interchangeable. The source partition id only spreads the sort of many duplicates across tasks.
    df = log.select(
        "conv_id",
        F.col("turn").cast("long"),
        *filled_columns,
        F.spark_partition_id().alias("origin"),
    )
    df = df.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["conv_id", "role", "digest"]
    hot_conv_ids = find_hot_keys(log, "conv_id")
    hot_dedup_keys = find_hot_keys(df, *dedup_keys) if hot_conv_ids else hot_conv_ids
    df = number_rows(
        df,
        ["conv_id"],
        ["turn", "role", "text", "origin"],
        "position",
        start=0,
        hot=hot_conv_ids,
    )
    df = number_rows(df, dedup_keys, ["position"], "copy", hot=hot_dedup_keys)

    last = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~last.isin(*".!?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    df = df.withColumns(
        {
            "fault": fault,
            "initial": F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE),
        }
    )
    step = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{DISCARDED}' END"
    return df.selectExpr(
        "conv_id",
        "position",
        f"{step} AS step",
        "turn",
        "role",
        "text",
        "fault",
        "initial",
    )


def _search_chunks(
    steps: Column, search: Callable[[list[Step]], Any], result_type: pa.DataType
) -> Column:
    """Apply ``search`` to each chunk's steps, skipping nulls.

    Most conversations share a few step sequences, so each distinct sequence is searched only once per batch.
    """

    @F.arrow_udf(from_arrow_type(result_type))
    def search_batch(chunks: pa.Array) -> pa.Array:
        encoded = chunks.dictionary_encode()
        results = [
            search(parse_steps(sequence)) for sequence in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, result_type).take(encoded.indices)

    return search_batch(steps)


def _compute_edit_scripts(df: DataFrame, chunk_size: int, store: Store) -> DataFrame:
    """Group rows with a ``position`` and a ``step`` into chunks, each with its part of the optimal edit ``script``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(*df.drop("conv_id").columns))
    ).alias("parts")
    chunks = df.groupBy("conv_id", F.expr(f"position DIV {chunk_size} AS piece")).agg(
        sorted_parts
    )
    steps = F.array_join("parts.step", " ")
    is_single = F.expr(f"piece = 0 AND size(parts) < {chunk_size}")
    search_columns = {
        "script": _search_chunks(
            F.when(is_single, steps),
            lambda steps: EditSearch(steps).cheapest().script,
            pa.string(),
        ),
        "moves": _search_chunks(
            F.when(~is_single, steps), crossings, _TRANSITIONS_TYPE
        ),
    }
    chunks = store(chunks.withColumns(search_columns), "pieces")
    single_chunk = chunks.filter("script IS NOT NULL")
    multi_chunk = chunks.filter("script IS NULL")
    if multi_chunk.isEmpty():
        return single_chunk.drop("moves")

    # For the next level, encode each transition's sorted index as a single character, which preserves their order.
    encoded_moves = F.transform(
        "moves", lambda move, idx: move.withField("script", F.char(idx + ord("0")))
    )
    next_level = multi_chunk.select(
        "conv_id",
        F.col("piece").alias("position"),
        F.to_json(encoded_moves).alias("step"),
    )
    choices = (
        _compute_edit_scripts(next_level, chunk_size, store)
        .selectExpr(
            "conv_id",
            "piece",
            "posexplode(regexp_extract_all(script, '.(?:I.)*', 0)) AS (place, choice)",
        )
        .selectExpr(
            f"struct(conv_id, piece * {chunk_size} + place AS piece) AS key", "choice"
        )
    )
    script = F.concat(
        F.get("moves", F.ascii("choice") - ord("0"))["script"],
        F.substr("choice", F.lit(2)),
    )
    resolved = multi_chunk.join(
        choices, F.struct("conv_id", "piece") == F.col("key")
    ).withColumn("script", script)
    return single_chunk.drop("moves").unionByName(
        resolved.drop("moves", "key", "choice")
    )


def _apply_edit_scripts(chunks: DataFrame, chunk_size: int) -> DataFrame:
    edits_by_message = "regexp_extract_all(script, '(?:I.)?(?:D|K|R.)(?:(?:I.)+$)?', 0)"
    message = """named_struct(
        'edit', left(edit, 1),
        'turn', if(edit LIKE 'I_', NULL, part.turn),
        'role', CASE right(edit, 1) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE part.role END,
        'text', if(edit LIKE 'I_', '', part.text))"""
    apply_edits = f"(part, edits) -> transform(regexp_extract_all(edits, 'K|[IR].', 0), edit -> {message})"
    messages = f"posexplode(flatten(zip_with(parts, {edits_by_message}, {apply_edits}))) AS (place, message)"
    # A chunk has at most one insert before each message and two at its end.
    position = f"piece * {2 * chunk_size + 2} + place AS position"
    return chunks.selectExpr("conv_id", "piece", messages).selectExpr(
        "conv_id", position, "message.*"
    )


def _build_report(chunks: DataFrame) -> DataFrame:
    faults = ("blank", "duplicate", "truncated")
    costs = {
        "D": edit_search.DELETE_COST,
        "I": edit_search.INSERT_COST,
        "R": edit_search.REROLE_COST,
    }
    fault_edits = "zip_with(parts.fault, regexp_extract_all(script, '[DKR]', 0), (fault, edit) -> fault || edit)"
    retained_truncated = (
        f"size(filter({fault_edits}, fate -> fate IN ('truncatedK', 'truncatedR')))"
    )
    edit_costs = " + ".join(
        f"{cost} * regexp_count(script, '{edit}')" for edit, cost in costs.items()
    )
    summaries = chunks.withColumn(
        "turns", F.array_distinct(F.array_compact("parts.turn"))
    ).selectExpr(
        "conv_id",
        *(
            f"size(filter(parts.fault, fault -> fault = '{fault}')) AS {fault}"
            for fault in faults
        ),
        f"{edit_costs} + {edit_search.TRUNCATED_COST} * {retained_truncated} AS cost",
        "struct(piece, translate(script, 'ua', '') AS audit, array_join(parts.initial, '') AS initials) AS trace",
        # Only a chunk's first and last turns can also appear in other chunks.
        "array_compact(array(array_min(turns), array_max(turns))) AS outer_turns",
        "greatest(size(turns) - 2, 0) AS inner_turns",
    )
    totals = summaries.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in (*faults, "cost", "inner_turns")),
        F.sort_array(F.collect_list("trace")).alias("trace"),
        F.array_distinct(F.flatten(F.collect_list("outer_turns"))).alias("turns"),
    )
    turn_span = "CAST(array_max(turns) AS DECIMAL(20)) - array_min(turns) + 1"
    return totals.selectExpr(
        "conv_id",
        f"try_cast(coalesce({turn_span} - inner_turns - size(turns), 0) AS BIGINT) AS gaps",
        *faults,
        "bigint(regexp_count(array_join(trace.initials, ''), '(?!su|ua|au).(?=.)')) AS illegal",
        "cost",
        "array_join(trace.audit, '') AS audit",
    )


def repair_conversations(
    log: DataFrame, messages_per_piece: int = MESSAGES_PER_CHUNK
) -> RepairResult:
    """Apply the minimum-cost repair to each conversation, breaking ties by the smallest audit string in ASCII order.

    ``messages`` has ``conv_id``, an ascending ``position``, the ``edit`` that produced the message, its original
    ``turn`` (null if inserted), ``role`` and ``text``. ``report`` has per-conversation counts of missing turns
    (``gaps``), each fault and ``illegal`` role transitions, along with the ``cost`` and the ``audit``.

    Roles are identified by their first letter. Null roles and texts are treated as empty, rows with a null ``conv_id``
    form one conversation, repeated rows are duplicates, other columns are ignored, and an empty log gives empty
    results. A task holds one chunk's texts at a time, so lower ``messages_per_piece`` for very long texts; this does
    not affect the results.
    """
    if not 2 <= messages_per_piece <= _MAX_CHUNK_SIZE:
        raise ValueError(f"a piece has from 2 to {_MAX_CHUNK_SIZE} messages")
    with workspace(log.sparkSession) as store:
        chunks = _compute_edit_scripts(
            _diagnose_messages(log), messages_per_piece, store
        )
    return RepairResult(
        _apply_edit_scripts(chunks, messages_per_piece), _build_report(chunks)
    )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[pa.Scalar, str]]:
        lines = (
            line
            for batch in batches
            for line in zip(batch["conv_id"], batch["line"].to_pylist())
        )
        for conv_id, conv_lines in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256(next(conv_lines)[1])
            for _, line in conv_lines:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        ids, digests = zip(*rows)
        yield pa.record_batch(
            {"conv_id": pa.array(ids, ids[0].type), "sha256": pa.array(digests)}
        )


def compute_transcript_digests(messages: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each conversation's ``role:text`` lines, newline-joined in ``position`` order.

    SHA-256 cannot be computed in parallel, so each conversation is streamed through one task without being held in
    memory.
    """
    lines = messages.select(
        "conv_id",
        "position",
        F.concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_lines.mapInArrow(
        _digest_lines, lines.selectExpr("conv_id", "string(line) AS sha256").schema
    )

"""Load a folder of match CSV files from any source, quarantining invalid files and records.

Spark's CSV parser splits and casts the fields using the declared schema. Records are validated before parsing,
because the parser would pad a record with too few fields and fail the whole job on a very wide one.

A small file, such as a team's season, is read, validated and numbered by one task, with no shuffle. A larger one
is scanned in splits, each validated and numbered by the task that reads it. Per-split offsets then adjust
these numbers, so records are never sorted and at most one record per split is shuffled.
"""

from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from matside.functions.links import ID_DIGITS
from matside.operators.skew import add_running_sums, salted_join
from matside.schemas import CSV_HEADER, MATCH_SCHEMA, MATCH_COLUMNS
from matside.sources import files
from matside.sources.csv_export import CSV_DIALECT
from matside.sources.landing import decode_landed_path
from matside.sources.quoted_lines import (
    IN_FILE,
    SPLIT,
    join_by_split,
    merge_partial_records,
    assemble_records_by_split,
    split_into_records,
)
from matside.sources.scratch import materialize

# Imported rows with the same date are ordered by these columns instead of seq.
FILE_ORDER = ("file_path", "record_no")

# Files up to this size are read whole, unless they exceed Spark's split size. The result is the same either way.
MAX_WHOLE_FILE_BYTES = 2**20

# Broadcast threshold for the table of file paths and their seq offsets.
MAX_BROADCAST_BYTES = 32 * 2**20

_FIELD = '(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_NUMBERS = {"season": "[0-9]{4}", "opponent_id": ID_DIGITS, "wrestler_id": ID_DIGITS}
_BYTE_ORDER_MARK = chr(0xFEFF)

# The parser treats these two characters as end of input, so they are percent-encoded during parsing.
_RESERVED = chr(0) + chr(0xFFFF)


class CsvImportResult(NamedTuple):
    """Matches keyed by ``file_path`` and ``record_no``, and rejects with ``file_path``, ``reason``, ``record``."""

    matches: DataFrame
    rejects: DataFrame


class _ValidationResult(NamedTuple):
    """Records after the header (``text``, ``problem``, ``record_no``) and each file's ``has_header`` flag."""

    records: DataFrame
    files: DataFrame


def _rejection_reason(text: Column) -> Column:
    """Return the reason a record is rejected, or null if it is valid."""

    def matches_format(field_patterns: dict[str, str], prefix: str = "") -> Column:
        fields = (
            (
                f'(?:{field_patterns[name]}|"{field_patterns[name]}")'
                if name in field_patterns
                else _FIELD
            )
            for name in MATCH_COLUMNS
        )
        return text.rlike(rf"^{prefix}{','.join(fields)}\r?\z")

    return (
        F.when(matches_format(_NUMBERS), None)
        .when(text.rlike(rf"^{_BYTE_ORDER_MARK}?\r*\z"), "blank")
        .when(
            matches_format(
                dict(zip(MATCH_COLUMNS, CSV_HEADER)), f"{_BYTE_ORDER_MARK}?"
            ),
            "header",
        )
        .when(~matches_format({}), "wrong_field_count")
        .when(~matches_format({"season": _NUMBERS["season"]}), "bad_season")
        .otherwise("bad_id")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each accepted ``record`` into the match columns."""
    record = F.col("record")
    is_encoded = F.col("is_encoded")
    encoded_record = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(quote(char))),
        f"%+{_RESERVED}",
        record,
    )
    fields = F.from_csv(
        F.when(is_encoded, encoded_record).otherwise(record),
        MATCH_SCHEMA.simpleString(),
        CSV_DIALECT,
    )
    parsed_df = records.withColumn(
        "is_encoded", record.rlike(f"[{_RESERVED}]")
    ).withColumn("fields", fields)
    string_field_expr = (
        "nullif(if(is_encoded, url_decode(fields.{0}), fields.{0}), '') AS {0}".format
    )
    field_exprs = (
        f"fields.{name}" if name in _NUMBERS else string_field_expr(name)
        for name in MATCH_COLUMNS
    )
    return parsed_df.selectExpr(*FILE_ORDER, *field_exprs)


def _validate_whole_files(contents: DataFrame) -> _ValidationResult:
    validated_records = F.transform(
        split_into_records(F.col("text")),
        lambda text: F.struct(text, _rejection_reason(text)),
    )
    rows = (
        contents.select(
            "file_path",
            validated_records.cast(
                "array<struct<text: string, problem: string>>"
            ).alias("records"),
        )
        .selectExpr(
            "file_path",
            "filter(records, record -> record.problem IS DISTINCT FROM 'blank') AS records",
        )
        .selectExpr(
            "*",
            "if(size(records) > 0, records[0].problem <=> 'header', NULL) AS has_header",
        )
        .selectExpr(
            "*", "if(has_header, slice(records, 2, size(records)), NULL) AS body"
        )
        # Put accepted records first so that their array positions serve as record numbers.
        .selectExpr(
            "*",
            "filter(body, r -> r.problem IS NULL) || filter(body, r -> r.problem IS NOT NULL) AS sorted",
        )
        .selectExpr(
            "file_path", "has_header", "posexplode_outer(sorted) AS (place, record)"
        )
        .selectExpr("file_path", "has_header", "record.*", "bigint(place) AS record_no")
    )
    rows = materialize(rows, "csv-records")
    return _ValidationResult(
        rows.filter("text IS NOT NULL").drop("has_header"),
        rows.select("file_path", "has_header"),
    )


def _compute_split_totals(records: DataFrame) -> DataFrame:
    """Compute each split's ``accepted`` count, ``last`` record number and running total in its file (``through``).

    ``opening`` holds the position of the file's first non-blank record and whether it is the header; null if none.
    """
    split_stats = records.groupBy(*SPLIT).agg(
        F.expr("count_if(problem IS NULL) AS accepted"),
        F.expr("max(number) AS last"),
        F.expr("min(if(problem = 'blank', NULL, place)) AS filled"),
        F.expr("min(if(problem = 'header', place, NULL)) AS header"),
    )
    first_in_split = "nvl2(filled, struct(split, filled AS place, filled <=> header AS is_header), NULL)"
    first_in_file = f"min({first_in_split}) OVER (PARTITION BY file_path) AS opening"
    return split_stats.selectExpr(
        *SPLIT, "accepted", "last", f"sum(accepted) {IN_FILE} AS through", first_in_file
    )


def _validate_lines(lines: DataFrame) -> _ValidationResult:
    reason = _rejection_reason(F.col("text"))
    split_records = assemble_records_by_split(lines).withColumn(
        "problem", F.when(F.isnull("ends_in"), reason).otherwise("cut")
    )
    # The id only increments when evaluated, so ``number`` is consecutive across a task's accepted records.
    accepted_id = F.when(F.isnull("problem"), F.monotonically_increasing_id())
    split_records = materialize(
        split_records.withColumns(
            {"place": F.monotonically_increasing_id(), "number": accepted_id}
        ),
        "csv-records",
    )
    # A record merged across split boundaries sorts before all other records in its split.
    merged_records = materialize(
        merge_partial_records(split_records).withColumns(
            {"problem": reason, "place": F.lit(-1)}
        ),
        "csv-mended",
    )
    records = split_records.filter("ends_in IS NULL").unionByName(
        merged_records, allowMissingColumns=True
    )
    split_totals = materialize(_compute_split_totals(records), "csv-totals")

    follows_header = (
        "opening.is_header AND (split != opening.split OR place != opening.place)"
    )
    body_records = join_by_split(records, split_totals).filter(follows_header)
    record_no = "through - coalesce(last - number + 1, accepted) AS record_no"
    header_flags = split_totals.selectExpr(
        "file_path", "opening.is_header AS has_header"
    )
    return _ValidationResult(
        body_records.selectExpr("file_path", "text", "problem", record_no), header_flags
    )


def _build_import_result(
    validation_results: list[_ValidationResult], listed: DataFrame
) -> CsvImportResult:
    records, header_flags = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*validation_results)
    )
    records = records.selectExpr(
        "*", r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    )
    reason = "if(problem = 'header', 'repeated_header', problem) AS reason"
    rejected_files = (
        header_flags.unionByName(listed, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(F.max("has_header").alias("has_header"))
        .filter("has_header IS NOT TRUE")
        .selectExpr("file_path", "nvl2(has_header, 'bad_header', 'empty_file')", "NULL")
    )
    rejects = (
        records.filter("problem != 'blank'")
        .selectExpr("file_path", reason, "record")
        .union(rejected_files)
    )
    return CsvImportResult(_parse_records(records.filter("problem IS NULL")), rejects)


def _scan_text_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    whole: bool,
) -> DataFrame:
    text_df = reader.text(
        files.escape_glob(folder),
        wholetext=whole,
        lineSep="\n",
        recursiveFileLookup=True,
    )
    file_path = decode_landed_path(files.relative_file_path(spark, folder)).alias(
        "file_path"
    )
    return text_df.select(
        file_path,
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )


def scan_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the lines of all files under ``folder`` for :func:`validate_records`. Supports batch and streaming."""
    return _scan_text_files(spark, reader, folder, whole=False)


def uris_to_file_paths(uris: DataFrame, folder: str) -> DataFrame:
    """Convert each ``uri`` under ``folder`` to the ``file_path`` that :func:`scan_lines` assigns it."""
    return uris.select(
        decode_landed_path(
            files.relative_file_path(uris.sparkSession, folder, "uri")
        ).alias("file_path")
    )


def validate_records(lines: DataFrame, listed: DataFrame) -> CsvImportResult:
    """Split a micro-batch from :func:`scan_lines` into matches and rejects, as :func:`read_matches_csv` does.

    Zero-byte files have no lines, so they appear only in ``listed``, the batch's paths from :func:`uris_to_file_paths`.
    """
    return _build_import_result([_validate_lines(lines)], listed)


def read_matches_csv(spark: SparkSession, folder: str) -> CsvImportResult:
    """Load every file under ``folder``. Empty fields become null; all other text, including ``NA``, is preserved.

    A file whose first record is not the header is rejected entirely. A valid record has 13 fields, a four-digit
    season and two numeric ids. Empty lines are ignored. Large files are read in splits, even when a multiline field
    spans several of them.
    """
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    is_small = F.col("_metadata.file_size") <= min(MAX_WHOLE_FILE_BYTES, split_bytes)
    contents = _scan_text_files(spark, spark.read, folder, whole=True)
    validation_results = [_validate_whole_files(contents.filter(is_small))]
    # The size filter prunes files at listing time, so this check reads no data.
    if contents.filter(~is_small).rdd.getNumPartitions():
        validation_results.append(
            _validate_lines(scan_lines(spark, spark.read, folder).filter(~is_small))
        )
    return _build_import_result(
        validation_results,
        uris_to_file_paths(files.get_input_file_uris(contents), folder),
    )


def assign_seq_in_file_order(records: DataFrame) -> DataFrame:
    """Convert accepted records to raw match rows, assigning ``seq`` from 0 by file path and position in the file.

    Only one row per file is sorted. Records are not shuffled unless the per-file offsets are too large to broadcast.
    """
    record_counts = records.groupBy("file_path").agg(
        F.expr("max(record_no) + 1 AS size")
    )
    running_totals = add_running_sums(
        record_counts, [], ["file_path"], {"through": "size"}
    )
    file_offsets = materialize(
        running_totals.selectExpr("file_path", "through - size AS first_seq"),
        "csv-files",
    )
    if (
        file_offsets.selectExpr(
            "coalesce(sum(octet_length(file_path) + 32), 0)"
        ).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        joined_df = records.join(F.broadcast(file_offsets), "file_path")
    else:
        joined_df = salted_join(
            records, file_offsets, ["file_path"], spread_by=["record_no"]
        )
    return joined_df.selectExpr("first_seq + record_no AS seq", *MATCH_COLUMNS)

"""Export match rows to CSV: partitioned by team and season, partitioned by season, or unpartitioned.

Every file has a header and the 13 match columns with standard quoting, so any CSV tool can read it.
Row order is not stored in a column; it is implied by the order of files and records.
"""

from collections.abc import Sequence

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from matside.operators.skew import number_rows
from matside.schemas import CSV_HEADER, MATCH_SCHEMA, MATCH_COLUMNS
from matside.session import session_settings
from matside.sources import files
from matside.sources.scratch import materialize
from matside.sources.task_files import write_in_tasks

# Quotes are doubled, not backslash-escaped. An explicit line separator makes Spark preserve line breaks in fields.
CSV_DIALECT = {"encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
HEADER_LINE = f"{','.join(CSV_HEADER)}\n".encode()

_RECORD_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_RECORD_OPTIONS,
    "header": True,
    "maxRecordsPerFile": 0,
    # Skip Hadoop's checksum files on local disk, since they make an export unreadable after a manual edit.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_READ_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "multiLine": True,
    "recursiveFileLookup": True,
}

# Spark's default open cost of 4 MB per file would create one task for every few dozen team files.
_SMALL_FILES = {"spark.sql.files.openCostInBytes": "128k"}

# Sort key for the records in a folder. File name length comes first so that part 100000 sorts after part 99999.
PLACE_IN_EXPORT = """struct(
    length(_metadata.file_name) AS width, _metadata.file_name AS file, monotonically_increasing_id() AS line)"""

# Glob matching every top-level entry that an export can create.
_EXPORT_ENTRIES = (
    "{part-*,school=*,year=*,_SUCCESS,_temporary,_drafts,.spark-staging-*,.*.crc}"
)


def _asc_nulls_last(order: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in order]


def format_csv_record() -> Column:
    """Serialize the match columns as a newline-terminated CSV record, matching :func:`write_csv` output."""
    return F.concat(
        F.to_csv(F.struct(*MATCH_COLUMNS), _RECORD_OPTIONS),
        F.lit(CSV_DIALECT["lineSep"]),
    )


def write_csv(
    rows: DataFrame, path: str, *folders: str, keep_others: bool = False
) -> None:
    """Write the match columns under their CSV header names, partitioned by the ``folders`` columns."""
    spark = rows.sparkSession
    if files.count_entries(spark, path, _EXPORT_ENTRIES) < files.count_entries(
        spark, path, "*"
    ):
        raise FileExistsError(
            f"{path} holds more than an earlier export, so it is not replaced"
        )
    renamed_df = rows.selectExpr(
        *(f"{name} AS `{header}`" for name, header in zip(MATCH_COLUMNS, CSV_HEADER)),
        *folders,
    )
    writer = renamed_df.write.options(
        partitionOverwriteMode="dynamic" if keep_others else "static", **_WRITE_OPTIONS
    )
    writer.mode("overwrite").partitionBy(*folders).csv(path)


def _safe_folder_name(text: Column) -> Column:
    """Build a readable folder name that is safe on any file system.

    The hash suffix prevents collisions between values that differ only in case, accents or punctuation.
    """
    slug = F.left(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), F.lit(60))
    return F.concat_ws("_", slug, F.left(F.sha2(text, 256), F.lit(16)))


def _write_new_team_files(rows: DataFrame, uri: str, order: Sequence[str]) -> None:
    """Write to an empty folder using the same ``school`` and ``year`` partition layout as :func:`write_csv`."""
    file_system, root = FileSystem.from_uri(uri)
    year_expr = "coalesce(string(year), '__HIVE_DEFAULT_PARTITION__')"
    rows_with_path = rows.withColumn(
        "path",
        F.expr(f"concat('school=', school, '/year=', {year_expr}, '/part-00000.csv')"),
    )
    staging_dir = f"{root}/_drafts"
    file_system.create_dir(staging_dir)
    write_in_tasks(
        rows_with_path, order, HEADER_LINE, format_csv_record(), file_system, root
    )
    file_system.delete_dir(staging_dir)
    file_system.open_output_stream(f"{root}/_SUCCESS").close()


def write_team_csv(
    matches: DataFrame,
    path: str,
    order: Sequence[str] = ("seq",),
    team: Sequence[str] = ("wrestler_school",),
    keep_others: bool = False,
) -> None:
    """Write one file per team and season, sorted by ``order``. The ``team`` columns identify a team.

    The whole folder is overwritten unless ``keep_others`` is set, which preserves partitions with no new rows.

    On a local file system, Hadoop's writer spawns a process per file and folder, and the driver then moves each file.
    To avoid that cost, tasks write new local exports directly. Overwriting an existing export uses Spark's writer.
    """
    partition_cols = ("school", "year")
    rows = matches.withColumns(
        {"school": _safe_folder_name(F.concat_ws(" ", *team)), "year": F.col("season")}
    )
    uri = files.get_qualified_uri(matches.sparkSession, path)
    if uri.startswith("file:") and not files.count_entries(
        matches.sparkSession, path, "*"
    ):
        _write_new_team_files(rows, uri, order)
    else:
        sorted_df = rows.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, *order
        )
        write_csv(sorted_df, path, *partition_cols, keep_others=keep_others)


def with_team_file_flag(
    team_seasons: DataFrame, path: str, team: Sequence[str], name: str
) -> DataFrame:
    """Add a column flagging whether the export at ``path`` has a file for each row's ``team`` and ``season``."""
    listing = team_seasons.sparkSession.read.load(
        files.escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    exported_partitions = listing.select(
        F.regexp_extract("path", "/(school=[^/]*/year=[^/]*)/[^/]*$", 1).alias(
            "_folder"
        )
    )
    partition_path = F.format_string(
        "school=%s/year=%d", _safe_folder_name(F.concat_ws(" ", *team)), "season"
    )
    joined_df = team_seasons.join(
        exported_partitions.distinct(), partition_path == F.col("_folder"), "left"
    )
    return joined_df.withColumn(name, F.isnotnull("_folder")).drop("_folder")


def get_season_folder(path: str, season: int) -> str:
    """Return the partition path that :func:`write_season_csv` uses for a season."""
    return f"{path}/year={season}"


def write_season_csv(
    matches: DataFrame,
    path: str,
    order: Sequence[str] = ("seq",),
    season: int | None = None,
) -> None:
    """Write one partition per season, or overwrite only the given ``season``.

    A large season is range-partitioned across several files, with each wrestler's rows sorted by ``order``.
    """
    if season is None:
        rows = matches.withColumn("year", F.col("season"))
        write_csv(
            rows.orderBy("year", "wrestler_id", *_asc_nulls_last(order)), path, "year"
        )
    else:
        write_full_csv(
            matches.filter(F.col("season") == season),
            get_season_folder(path, season),
            order,
        )


def write_full_csv(
    matches: DataFrame, path: str, order: Sequence[str] = ("seq",)
) -> None:
    """Write all rows to one folder, sorted by wrestler and ``order`` within and across part files.

    The sort uses range partitioning, so even a heavily skewed wrestler's rows are written by many tasks.
    """
    if matches.isEmpty():
        # An unpartitioned write would produce a header-only file.
        write_csv(matches.withColumn("year", F.col("season")), path, "year")
    else:
        write_csv(matches.orderBy("wrestler_id", *_asc_nulls_last(order)), path)


def create_export_reader(spark: SparkSession) -> DataFrameReader:
    """Create a reader configured with the export schema and CSV dialect."""
    return spark.read.schema(MATCH_SCHEMA).options(**_READ_OPTIONS)


def read_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV exports written by this module. Nulls and empty strings are both read as null."""
    return create_export_reader(spark).csv([files.escape_glob(path) for path in paths])


def read_export_in_order(
    spark: SparkSession, path: str, keys: Sequence[str], name: str
) -> DataFrame:
    """Read an export, numbering each key's rows from 0 by file name and then by position in the file."""
    with session_settings(spark, _SMALL_FILES):
        rows = materialize(
            read_export(spark, path).selectExpr("*", f"{PLACE_IN_EXPORT} AS _place"),
            "export",
        )
    return number_rows(
        rows, keys, ["_place.width", "_place.file", "_place.line"], name, start=0
    ).drop("_place")

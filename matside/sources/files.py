"""Path and small-file utilities for any file system that Spark is configured to use."""

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_file_path(
    spark: SparkSession, folder: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each row's file path relative to ``folder``. ``uri_col`` defaults to a file scan's metadata path."""
    depth = urlsplit(get_qualified_uri(spark, folder)).path.rstrip("/").count("/")
    return _decode_uri(
        F.regexp_replace(uri_col, f"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")
    )


def get_input_file_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including zero-byte files, from Spark's existing listing."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    return DataFrame(
        spark._jsparkSession.createDataset(uris, jvm.Encoders.STRING()).toDF(), spark
    ).toDF("uri")


def reads_from_folder(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``df`` is under ``folder``."""
    # Hadoop formats a URI without a host with either one slash or three, so normalize to one.
    prefix = unquote(
        get_qualified_uri(df.sparkSession, folder).replace(":///", ":/", 1)
    )
    uri = _decode_uri(F.regexp_replace("uri", "^([^:/]+):///", "$1:/"))
    return not get_input_file_uris(df).filter(uri.startswith(f"{prefix}/")).isEmpty()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if they are missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder that match a glob pattern. Return 0 if the folder is missing."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return len(file_system.globStatus(glob_path) or ())


def list_entries(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob pattern."""
    file_system, glob_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        entry.getPath().toString() for entry in file_system.globStatus(glob_path) or ()
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``FileExistsError`` rather than overwrite an existing target."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def move_creating_parents(spark: SparkSession, source: str, target: str) -> None:
    """Create any missing parent folders of ``target``, then call :func:`move`."""
    make_folder(spark, target.rpartition("/")[0])
    move(spark, source, target)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON record written by :func:`write_json_record`."""
    return json.loads(read_bytes(spark, path))


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)

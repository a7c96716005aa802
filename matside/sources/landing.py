"""Write a DataFrame of file contents to a landing folder for file-based batch and streaming jobs."""

import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matside.session import session_settings
from matside.sources import files

# The original path is encoded and split into numbered segments that fit the file name length limit.
_MAX_NAME_LENGTH = 200
_LANDED_SEGMENT_PATTERN = "(?:^|/)landed[0-9]+=_([^/.]*)"

# Each row holds a whole file, so cap Arrow batches by size well before Spark's 10,000-row limit.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}


def _write_to_mounted_folder(
    df: DataFrame, partition_cols: list[str], root: Path
) -> None:
    """Write directly to a mounted folder, because Hadoop would spawn a process for every small file."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                target_path = root / f"{name}.csv"
                temp_path = root / f"_draft-{uuid.uuid4().hex}"
                target_path.parent.mkdir(parents=True, exist_ok=True)
                temp_path.write_bytes(f"{content}\n".encode())
                temp_path.replace(target_path)
            yield batch.select(["name"])

    relative_path = F.concat_ws(
        "/", *(F.concat(F.lit(f"{col_name}="), col_name) for col_name in partition_cols)
    )
    written_df = df.select(relative_path.alias("name"), "content").mapInArrow(
        write_batches, "name string"
    )
    with session_settings(df.sparkSession, _SMALL_BATCH_SETTINGS):
        written_df.write.format("noop").mode("append").save()


def land_files(contents: DataFrame, folder: str, **subfolders: Column) -> None:
    """Write each row's ``content`` to a file in ``folder``, with a trailing newline.

    Writes run on the executors and support any file system. Each keyword argument adds a ``name=value`` partition
    directory. ``file_path`` is encoded so that it cannot escape the folder or be treated by Spark as a hidden or
    compressed file. :func:`decode_landed_path` recovers it exactly.
    """
    spark = contents.sparkSession
    files.make_folder(spark, folder)
    encoded_path = F.expr(
        "translate(replace(replace(url_encode(file_path), '.', '%2E'), '*', '%2A'), '%', '~')"
    )
    max_path_length = contents.select(F.max(F.length(encoded_path))).first()[0] or 1
    path_segments = {
        f"landed{index}": F.concat(
            F.lit("_"), F.substring(encoded_path, start + 1, _MAX_NAME_LENGTH)
        )
        for index, start in enumerate(range(0, max_path_length, _MAX_NAME_LENGTH))
    }
    partition_cols = subfolders | path_segments
    output_df = (
        contents.withColumns(partition_cols)
        .select(*partition_cols, "content")
        .fillna({"content": ""})
    )
    folder_uri = urlsplit(files.get_qualified_uri(spark, folder))
    if folder_uri.scheme == "file":
        _write_to_mounted_folder(
            output_df, list(partition_cols), Path(unquote(folder_uri.path))
        )
    else:
        output_df.write.partitionBy(*partition_cols).mode("append").text(folder)


def decode_landed_path(path: Column) -> Column:
    """Decode a landed file's path to its original ``file_path``. Other paths are returned unchanged."""
    encoded_path = F.translate(
        F.array_join(F.regexp_extract_all(path, F.lit(_LANDED_SEGMENT_PATTERN)), ""),
        "~",
        "%",
    )
    return F.coalesce(
        F.when(path.rlike(_LANDED_SEGMENT_PATTERN), F.try_url_decode(encoded_path)),
        path,
    )

"""Classify captured pages by URL and parse their HTML into raw table rows."""

from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matside.functions.links import (
    PROFILE_PATTERN,
    RANKINGS_PATH,
    ROSTER_PATTERN,
    url_path,
)
from matside.functions.text import has_text
from matside.session import session_settings
from matside.sources import markup

# Pickle the parser module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# Approximate amount of HTML whose parsed rows a Python worker buffers at a time. Pages are never split.
BATCH_BYTES = 2**20

_PAGE_ROWS_TYPE = "array<struct<position:int, heading:string, cells:array<string>, link_text:string, link_href:string>>"
_PAGE_ROWS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "position": pa.int32(),
            "heading": pa.string(),
            "cells": pa.list_(pa.string()),
            "link_text": pa.string(),
            "link_href": pa.string(),
        }
    )
)


def classify_pages(pages_df: DataFrame) -> DataFrame:
    """Add each page's ``kind`` (rankings, roster, profile or other), the keys parsed from its URL and ``has_html``."""
    path, kind = F.col("_path"), F.col("kind")
    roster_keys = [
        F.when(kind == "roster", F.regexp_extract(path, ROSTER_PATTERN, group))
        for group in (1, 2, 3)
    ]
    profile_keys = [
        F.when(kind == "profile", F.regexp_extract(path, PROFILE_PATTERN, group))
        for group in (1, 2)
    ]
    return (
        pages_df.withColumn("_path", url_path(F.col("url")))
        .withColumn(
            "kind",
            F.when(path.rlike(PROFILE_PATTERN), "profile")
            .when(path.rlike(ROSTER_PATTERN), "roster")
            .when(path == RANKINGS_PATH, "rankings")
            .otherwise("other"),
        )
        .select(
            *pages_df.columns,
            "kind",
            roster_keys[0].try_cast("int").alias("season"),
            roster_keys[1].try_cast("long").alias("team_id"),
            profile_keys[0].try_cast("long").alias("wrestler_id"),
            F.coalesce(roster_keys[2], profile_keys[1]).alias("slug"),
            has_text(F.col("html")).alias("has_html"),
        )
    )


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow input batches at ``BATCH_BYTES``. Use around actions on :func:`parse_pages` output."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into *page rows* of raw text: one per team link, roster row or bout row.

    Each row keeps the page's columns except ``html``, plus those added by :func:`classify_pages`. An empty page,
    or a roster page without its table, produces one row at position -1. A downstream filter on ``kind`` is pushed
    down, so only the pages that a query needs are parsed. A job that needs several kinds should materialize
    the result to parse each page only once.
    """

    @F.arrow_udf(_PAGE_ROWS_TYPE)
    def extract_rows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for kinds, html_pages in batches:
            buffer, html_size = [], 0
            for kind, page in zip(kinds.to_pylist(), html_pages):
                html = page.as_py() or ""
                buffer.append(markup.page_rows(kind, html))
                if (html_size := html_size + len(html)) >= BATCH_BYTES:
                    yield pa.array(buffer, _PAGE_ROWS_ARROW_TYPE)
                    buffer, html_size = [], 0
            if buffer:
                yield pa.array(buffer, _PAGE_ROWS_ARROW_TYPE)

    known_df = classify_pages(pages_df).filter(F.col("kind") != "other")
    return known_df.select(
        *(c for c in known_df.columns if c != "html"),
        F.inline(extract_rows("kind", "html")),
    )
